WITH candidates AS (
    SELECT id AS order_id, {{time date_created}} AS order_date, {{time date_modified}} AS order_modified,
        coalesce({{non_blank status}}, 'unknown') AS order_status, nullif(customer_id, 0) AS customer_id,
        {{non_blank order_key}} AS order_key, {{non_blank number}} AS order_number,
        coalesce({{non_blank currency}}, 'EUR') AS currency, {{non_blank payment_method}} AS payment_method,
        {{amount_or_zero total}} AS order_total, {{amount_or_zero total_tax}} AS order_tax,
        {{amount_or_zero shipping_total}} AS order_shipping, {{amount_or_zero shipping_tax}} AS order_shipping_tax,
        {{time date_completed}} AS date_completed, {{time date_paid}} AS date_paid,
        {{non_blank created_via}} AS created_via,
        {{non_blank billing.first_name}} AS billing_first_name, {{non_blank billing.last_name}} AS billing_last_name,
        {{non_blank billing.company}} AS billing_company, {{non_blank billing.address_1}} AS billing_address_1,
        {{non_blank billing.address_2}} AS billing_address_2, {{non_blank billing.city}} AS billing_city,
        {{non_blank billing.postcode}} AS billing_postcode, {{non_blank billing.country}} AS billing_country,
        {{non_blank billing.email}} AS billing_email, {{non_blank billing.phone}} AS billing_phone,
        {{non_blank shipping.first_name}} AS shipping_first_name, {{non_blank shipping.last_name}} AS shipping_last_name,
        {{non_blank shipping.company}} AS shipping_company, {{non_blank shipping.address_1}} AS shipping_address_1,
        {{non_blank shipping.address_2}} AS shipping_address_2, {{non_blank shipping.city}} AS shipping_city,
        {{non_blank shipping.postcode}} AS shipping_postcode, {{non_blank shipping.country}} AS shipping_country,
        is_fresh
    FROM {{orders_for_refresh}}
)
FROM {{merged order_id}}
