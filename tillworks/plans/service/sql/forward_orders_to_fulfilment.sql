WITH forwarded AS (
    SELECT *, {{words replace(coalesce(shipping.address_1, ''), ',', '')}} AS shipping_words,
        {{words replace(coalesce(billing.address_1, ''), ',', '')}} AS billing_words
    FROM {{fulfilment_eligibility}} JOIN {{current order_docs}} ON id = order_id
    WHERE outcome = 'eligible'
), split AS (
    SELECT *, {{street_parts shipping_words; shipping}} AS delivery, {{street_parts billing_words; billing}} AS invoice
    FROM forwarded
)
SELECT order_id, request_id, ship_date || 'T22:00:00.000Z' AS planned_shipment, coalesce(billing.company, '') <> '' AS b2b,
    delivery[1] AS delivery_street, delivery[2] AS delivery_number, delivery[3] AS delivery_addition,
    invoice[1] AS invoice_street, invoice[2] AS invoice_number, invoice[3] AS invoice_addition,
    {{each_line coalesce(line.sku, '')}} AS skus, {{each_line line.quantity}} AS quantities
FROM split
