WITH chosen AS (
    SELECT response_id, fetched_at, answer ->> 'product_id' AS product_id, answer ->> 'location_name' AS location_name,
        coalesce(nullif(answer ->> 'sku', ''), answer ->> 'product_sku') AS sku,
        coalesce(nullif(answer ->> 'product_name', ''), answer ->> 'name') AS name,
        coalesce(nullif(answer ->> 'stock_quantity', ''), nullif(answer ->> 'quantity', ''), '0') AS on_hand,
        coalesce(nullif(answer ->> 'reserved_quantity', ''), nullif(answer ->> 'reserved', ''), '0') AS reserved,
        coalesce(nullif(answer ->> 'available_quantity', ''), nullif(answer ->> 'available', ''), on_hand) AS available,
        coalesce(nullif(answer ->> 'location_code', ''), answer ->> 'location') AS location,
        coalesce(nullif(answer ->> 'warehouse_code', ''), answer ->> 'warehouse') AS warehouse
    FROM {{responses stock_list}}
), sound AS (
    SELECT response_id, fetched_at, {{non_blank sku}} AS sku, fetched_at::DATE AS stock_date,
        {{non_blank name}} AS product_name, {{integer product_id}} AS product_id, {{integer on_hand}} AS stock_quantity,
        {{integer reserved}} AS reserved_quantity, {{integer available}} AS available_quantity,
        {{non_blank location}} AS location_code, {{non_blank location_name}} AS location_name,
        {{non_blank warehouse}} AS warehouse_code
    FROM chosen
    WHERE {{non_blank sku}} IS NOT NULL AND stock_quantity + reserved_quantity + available_quantity IS NOT NULL
), newest AS (
    SELECT * FROM sound WHERE fetched_at >= '2025-03-17'
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * EXCLUDE (response_id, fetched_at) FROM sound
WHERE fetched_at < '2025-03-17' AND (stock_date < '2025-03-13' OR NOT EXISTS (FROM newest))
QUALIFY row_number() OVER (PARTITION BY sku, stock_date ORDER BY fetched_at DESC, response_id DESC) = 1
UNION ALL
SELECT * EXCLUDE (response_id, fetched_at) REPLACE (DATE '2025-03-13' + unnest(range(8))::INT AS stock_date) FROM newest
