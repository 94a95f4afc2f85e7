WITH items AS (
    SELECT line.id AS subscription_item_id, id AS subscription_id, line.name AS item_name, line.product_id AS product_id,
        coalesce(line.variation_id, 0) AS variation_id, line.sku AS sku, coalesce(line.quantity, 1) AS quantity,
        {{amount_or_zero line.subtotal}} AS line_subtotal, {{amount_or_zero line.total}} AS line_total,
        is_fresh, fetch_id, line_no
    FROM {{lines {{both_pulls subscription_docs; true}}; line_items}}
    WHERE line.id <> 0
), known AS (
    SELECT * EXCLUDE (fetch_id, line_no) FROM items WHERE NOT is_fresh
    QUALIFY row_number() OVER (PARTITION BY subscription_item_id ORDER BY fetch_id DESC, line_no DESC) = 1
), candidates AS (
    FROM known
    UNION ALL
    SELECT * EXCLUDE (fetch_id, line_no) FROM items WHERE is_fresh AND subscription_id IN (SELECT subscription_id FROM known)
    QUALIFY row_number() OVER (PARTITION BY subscription_item_id ORDER BY fetch_id DESC, line_no DESC) = 1
)
FROM {{merged subscription_item_id}}
