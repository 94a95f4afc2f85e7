coalesce({{amount $1}}, 0)
