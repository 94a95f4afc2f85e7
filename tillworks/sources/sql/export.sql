-- The records of an export whose file has all required headers.
SELECT record_id, {{csv_fields header_line}} AS headers, {{csv_fields record_line}} AS fields
FROM export_records JOIN {{required_headers}} USING (export_name)
WHERE export_name = '$1' AND list_has_all(headers, required)
