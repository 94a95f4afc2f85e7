SELECT id AS product_id, name, coalesce(sku, '') AS sku, coalesce(short_description, '') AS description,
    {{amount_or_zero price}} AS price, {{amount_or_zero regular_price}} AS regular_price,
    coalesce(stock_status, 'instock') AS stock_status, stock_quantity,
    coalesce([image.src FOR image IN images IF image.src IS NOT NULL], []) AS image_urls
FROM {{current product_docs}}
WHERE type = 'subscription' AND status = 'publish'
