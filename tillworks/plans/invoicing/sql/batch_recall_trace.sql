WITH answers AS (
    SELECT order_id, json_extract(answer, '$.BatchLines[*]') AS listed FROM {{responses order_batches}}
    WHERE order_id IS NOT NULL AND json_type(answer, '$.BatchLines') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, response_id DESC) = 1
), shipped AS (
    SELECT DISTINCT {{non_blank line ->> 'Sku'}} AS sku, {{non_blank line ->> '$.BatchContent.Title'}} AS batch, order_id
    FROM {{lines answers; listed}}
)
SELECT sku, batch, order_id, id IS NOT NULL AS order_known, {{email_key billing.email}} AS email,
    {{time date_created}} AS date_created, shipping.postcode AS postcode, shipping.country AS country,
    count(*) OVER same_batch AS batch_orders, count(DISTINCT email) OVER same_batch AS batch_buyers
FROM shipped LEFT JOIN {{current order_docs}} ON id = order_id
WHERE sku IS NOT NULL AND batch IS NOT NULL
WINDOW same_batch AS (PARTITION BY sku, batch)
