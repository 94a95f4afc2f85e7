-- A member of a JSON object, or its first value if it is a list.
json_extract_string($1, CASE json_type($1, '$.$2') WHEN 'ARRAY' THEN '$.$2[0]' ELSE '$.$2' END)
