WITH records AS (
    SELECT *, CASE WHEN json_valid({{raw_field line_items}}) THEN {{raw_field line_items}} END AS listed
    FROM {{export serving_orders}}
)
SELECT record_id, {{integer {{raw_field id}}}} AS order_id, {{time_field created_date}} AS created_date,
    struct_pack(
        first_name := nullif({{raw_field billing_first_name}}, ''), last_name := nullif({{raw_field billing_last_name}}, ''),
        city := nullif({{raw_field billing_city}}, ''), country := nullif({{raw_field billing_country}}, '')) AS billing,
    coalesce(list_transform(json_extract(listed, '$[*]'), lambda line: struct_pack(
        name := {{scalar_or_first line; name}}, quantity := {{integer {{scalar_or_first line; quantity}}}})), [])
        AS line_items
FROM records
