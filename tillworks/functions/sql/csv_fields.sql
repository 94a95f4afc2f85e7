list_transform(regexp_extract_all($1 || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda field:
    CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END)
