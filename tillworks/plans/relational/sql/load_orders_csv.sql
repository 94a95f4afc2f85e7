SELECT record_id, {{id_field OrderID}} AS order_id, {{epoch_or_time_field OrderDate}} AS order_date,
    {{epoch_or_time_field OrderModified}} AS order_modified,
    coalesce({{field OrderStatus}}, 'unknown') AS order_status, {{id_field CustomerUserID}} AS customer_id,
    {{text_field OrderKey}} AS order_key, NULL::VARCHAR AS order_number,
    coalesce({{field Currency}}, 'EUR') AS currency, {{text_field PaymentMethod}} AS payment_method,
    coalesce({{amount_field OrderTotal}}, 0) AS order_total, coalesce({{amount_field OrderTax}}, 0) AS order_tax,
    coalesce({{amount_field OrderShipping}}, 0) AS order_shipping,
    coalesce({{amount_field OrderShippingTax}}, 0) AS order_shipping_tax,
    NULL::TIMESTAMP AS date_completed, NULL::TIMESTAMP AS date_paid, {{text_field CreatedVia}} AS created_via,
    {{text_field BillingFirstName}} AS billing_first_name, {{text_field BillingLastName}} AS billing_last_name,
    {{text_field BillingCompany}} AS billing_company, {{text_field BillingAddress1}} AS billing_address_1,
    {{text_field BillingAddress2}} AS billing_address_2, {{text_field BillingCity}} AS billing_city,
    {{text_field BillingPostcode}} AS billing_postcode, {{text_field BillingCountry}} AS billing_country,
    {{text_field BillingEmail}} AS billing_email, {{text_field BillingPhone}} AS billing_phone,
    {{text_field ShippingFirstName}} AS shipping_first_name, {{text_field ShippingLastName}} AS shipping_last_name,
    {{text_field ShippingCompany}} AS shipping_company, {{text_field ShippingAddress1}} AS shipping_address_1,
    {{text_field ShippingAddress2}} AS shipping_address_2, {{text_field ShippingCity}} AS shipping_city,
    {{text_field ShippingPostcode}} AS shipping_postcode, {{text_field ShippingCountry}} AS shipping_country
FROM {{export orders}}
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_modified IS NOT NULL
