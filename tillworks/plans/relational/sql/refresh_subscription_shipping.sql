SELECT id AS subscription_id, line_no, line.id AS subscription_shipping_id,
    coalesce({{trim line.method_title}}, '') AS shipping_method_name,
    {{amount_or_zero line.total}} AS shipping_cost, {{amount_or_zero line.total_tax}} AS shipping_tax
FROM {{lines {{fresh subscription_docs}}; shipping_lines}}
WHERE line.id <> 0
