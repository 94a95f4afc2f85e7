WITH candidates AS (
    SELECT id AS order_id, line.id AS order_item_id, line.name AS item_name, nullif(line.product_id, 0) AS product_id,
        nullif(line.variation_id, 0) AS variation_id, nullif(line.sku, '') AS sku, line.quantity AS quantity,
        {{amount_or_zero line.subtotal}} AS line_subtotal, {{amount_or_zero line.subtotal_tax}} AS line_subtotal_tax,
        {{amount_or_zero line.total}} AS line_total, {{amount_or_zero line.total_tax}} AS line_total_tax,
        nullif(line.tax_class, '') AS tax_class, is_fresh
    FROM {{lines {{orders_for_upsert}}; line_items}}
    WHERE line.id <> 0 AND line.name <> '' AND line.quantity >= 1
    QUALIFY line_no = max(line_no) OVER (PARTITION BY fetch_id, line.id)
)
FROM {{merged order_id, order_item_id}}
