WITH candidates AS (
    SELECT id AS product_id, name, coalesce(nullif(status, ''), 'unknown') AS status, nullif(sku, '') AS sku,
        {{amount_or_zero regular_price}} AS regular_price, {{amount sale_price}} AS sale_price,
        nullif(tax_class, '') AS tax_class, {{time date_created}} AS created_date,
        {{time date_modified}} AS modified_date, nullif(type, '') AS product_type, is_fresh
    FROM {{both_pulls product_docs; true}}
    WHERE name <> '' AND created_date IS NOT NULL AND modified_date IS NOT NULL
)
FROM {{merged product_id}}
