WITH listed AS (
    SELECT keyword AS sku, arg_min(label, rule_id) AS standardised_product
    FROM sku_rules WHERE rule_set = 'stock_name' GROUP BY keyword
), latest AS (
    SELECT * EXCLUDE (response_id, stock_date, product_name, standardised_product, product_id)
    FROM {{sound_stock_readings}}
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT listed.*, fetched_at IS NOT NULL AS answered, latest.* EXCLUDE (sku) FROM listed LEFT JOIN latest USING (sku)
