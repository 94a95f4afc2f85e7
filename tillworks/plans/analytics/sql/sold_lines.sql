-- The lines of sold orders with the labels of their product.
SELECT id, {{time date_created}} AS sold_at, line, family, pack_size, discounted
FROM {{lines {{current order_docs}}; line_items}} LEFT JOIN {{classify_catalog}} ON product_id = line.product_id
WHERE status IN ('completed', 'processing') AND sold_at IS NOT NULL
