list_filter(field_values, lambda entry: entry.field = $1)[1]
