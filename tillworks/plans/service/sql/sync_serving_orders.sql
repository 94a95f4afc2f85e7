SELECT id, status,
    CASE status WHEN 'completed' THEN 'Afgerond' WHEN 'processing' THEN 'In behandeling'
        WHEN 'on-hold' THEN 'In afwachting' WHEN 'pending' THEN 'In afwachting van betaling'
        WHEN 'cancelled' THEN 'Geannuleerd' WHEN 'refunded' THEN 'Terugbetaald' WHEN 'failed' THEN 'Mislukt'
        WHEN 'trash' THEN 'Verwijderd' ELSE status END AS status_display,
    customer_id, billing.first_name AS billing_first_name, billing.last_name AS billing_last_name,
    billing.email AS billing_email, billing.address_1 AS billing_address_1, billing.address_2 AS billing_address_2,
    billing.postcode AS billing_postcode, billing.city AS billing_city, billing.country AS billing_country,
    {{time date_created}} AS created_date,
    CASE WHEN status = 'completed' THEN {{time date_completed}} END AS completed_date,
    {{time date_modified}} AS date_modified, {{amount total}} AS total, payment_method, payment_method_title,
    {{each_line struct_pack(name := line.name, quantity := line.quantity)}} AS line_items
FROM {{current order_docs}}
ORDER BY created_date DESC NULLS LAST, id DESC
LIMIT 100000
