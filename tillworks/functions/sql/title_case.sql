coalesce(array_to_string(list_transform(string_split($1, ''), lambda letter, place:
    CASE WHEN place > 1 AND regexp_matches(substr($1, place - 1, 1), '\p{L}') THEN lower(letter)
         ELSE upper(letter) END), ''), '')
