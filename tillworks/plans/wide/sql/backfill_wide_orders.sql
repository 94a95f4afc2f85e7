SELECT id AS order_id, number AS order_number, order_key, payment_url, currency_symbol, status, currency,
    {{amount total}} AS total, {{amount discount_total}} AS discount_total, {{amount shipping_total}} AS shipping_total,
    customer_id, {{time date_created}} AS date_created, {{time date_modified}} AS date_modified,
    {{time date_completed}} AS date_completed, {{time date_paid}} AS date_paid, payment_method, payment_method_title,
    NULL::VARCHAR AS transaction_id, '' AS cart_hash, customer_ip_address, customer_user_agent, created_via, customer_note,
    billing.first_name AS billing_first_name, billing.last_name AS billing_last_name, billing.company AS billing_company,
    billing.address_1 AS billing_address_1, billing.address_2 AS billing_address_2, billing.city AS billing_city,
    billing.postcode AS billing_postcode, billing.country AS billing_country, billing.state AS billing_state,
    billing.email AS billing_email, shipping.first_name AS shipping_first_name, shipping.last_name AS shipping_last_name,
    shipping.company AS shipping_company, shipping.address_1 AS shipping_address_1,
    shipping.address_2 AS shipping_address_2, shipping.city AS shipping_city, shipping.postcode AS shipping_postcode,
    shipping.country AS shipping_country, shipping.state AS shipping_state,
    {{each_line line.id}} AS lineitems_id, {{each_line line.name}} AS lineitems_product_name,
    {{each_line line.quantity}} AS lineitems_quantity, {{each_line {{amount line.subtotal}}}} AS lineitems_subtotal,
    {{each_line {{amount line.total}}}} AS lineitems_total, {{each_line line.product_id}} AS lineitems_product_id,
    coalesce(list_transform(coupon_lines, lambda coupon: coupon.code), []) AS discount_code,
    coalesce(list_transform(coupon_lines, lambda coupon: {{amount coupon.discount}}), []) AS discount_per_code
FROM {{current order_docs}}
WHERE year({{time date_created}}) BETWEEN 2020 AND 2024
