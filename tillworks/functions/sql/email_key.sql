lower({{non_blank $1}})
