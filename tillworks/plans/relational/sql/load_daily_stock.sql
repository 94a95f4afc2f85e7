SELECT * EXCLUDE (response_id, fetched_at) FROM {{sound_stock_readings}}
QUALIFY row_number() OVER (PARTITION BY sku, stock_date ORDER BY fetched_at DESC, response_id DESC) = 1
