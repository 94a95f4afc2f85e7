SELECT id AS order_id, line_no, line.id AS order_item_id, coalesce({{trim line.name}}, '') AS item_name,
    nullif(line.product_id, 0) AS product_id, nullif(line.variation_id, 0) AS variation_id,
    {{non_blank line.sku}} AS sku, coalesce(nullif(line.quantity, 0), 1) AS quantity,
    {{amount_or_zero line.subtotal}} AS line_subtotal, {{amount_or_zero line.subtotal_tax}} AS line_subtotal_tax,
    {{amount_or_zero line.total}} AS line_total, {{amount_or_zero line.total_tax}} AS line_total_tax,
    is_fresh AS refreshed
FROM {{lines {{orders_after_refresh}}; line_items}}
WHERE line.id <> 0
