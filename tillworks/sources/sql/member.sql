-- A scalar of a delivery's payload, by its dotted path.
coalesce(json_extract_string(object, '$.$1'), {{form_value form; regexp_replace('$1', '\.(.*)', '[\1]')}})
