{{amount {{raw_field $1}}}}
