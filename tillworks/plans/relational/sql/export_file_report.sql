WITH files AS (
    SELECT export_name, file_name, header_line, count(*) AS records,
        count(*) - count(DISTINCT record_line) AS repeated_records,
        count(*) FILTER (len({{csv_fields record_line}}) <> len({{csv_fields header_line}})) AS ragged_records
    FROM export_records
    GROUP BY ALL
), headed AS (
    SELECT files.*, {{csv_fields header_line}} AS headers, coalesce(required, []) AS required
    FROM files LEFT JOIN {{required_headers}} USING (export_name)
)
SELECT export_name, file_name, header_line, list_has_all(headers, required) AS accepted,
    list_sort(list_filter(required, lambda name: NOT list_contains(headers, name))) AS missing_columns,
    list_sort(list_distinct(list_filter(headers, lambda name: NOT list_contains(required, name)))) AS extra_columns,
    records, repeated_records, ragged_records
FROM headed
