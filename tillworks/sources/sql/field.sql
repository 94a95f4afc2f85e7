{{non_blank {{raw_field $1}}}}
