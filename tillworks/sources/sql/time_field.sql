{{time {{raw_field $1}}}}
