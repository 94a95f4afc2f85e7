SELECT sku, arg_max(id, fetch_id) AS product_id, count(*) AS products
FROM {{current product_docs}}
WHERE sku <> ''
GROUP BY sku
