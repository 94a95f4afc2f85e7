SELECT id AS order_id, line_no, line.id AS shipping_item_id, coalesce({{trim line.method_title}}, '') AS shipping_method,
    {{amount_or_zero line.total}} AS shipping_cost, {{amount_or_zero line.total_tax}} AS shipping_tax,
    is_fresh AS refreshed
FROM {{lines {{orders_after_refresh}}; shipping_lines}}
WHERE line.id <> 0
