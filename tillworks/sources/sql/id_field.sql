nullif({{integer {{raw_field $1}}}}, 0)
