WITH candidates AS {{both_pulls product_docs; true}}
SELECT id, name, coalesce(sku, '') AS sku, {{amount_or_zero price}} AS price,
    {{amount_or_zero regular_price}} AS regular_price, {{amount_or_zero sale_price}} AS sale_price,
    coalesce(status, '') AS status,
    CASE action WHEN 'keep' THEN TIMESTAMP '2025-03-17' ELSE TIMESTAMP '2025-03-20 09:00:00' END AS last_updated
FROM {{merged id}}
