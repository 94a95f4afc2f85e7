WITH decoded AS (
    SELECT *, nullif({{integer {{member id}}}}, 0) AS subject, json_extract(object, '$.line_items[*]') AS lines,
        coalesce(len(lines), 0) > 0 OR concat({{member total}}, {{member currency}}) <> '' AS is_sale,
        concat({{member billing_period}}, {{member next_payment_date}}) <> '' AS recurs
    FROM {{deliveries}}
)
SELECT delivery_id, route, received_at, has_payload, CASE WHEN NOT is_sale THEN subject END AS customer_id,
    CASE WHEN is_sale AND NOT recurs THEN subject END AS order_id,
    CASE WHEN is_sale AND recurs THEN subject END AS subscription_id,
    {{member billing.email}} AS billing_email, {{member billing.first_name}} AS billing_first_name,
    {{member billing.last_name}} AS billing_last_name,
    nullif(list_filter([line ->> 'product_id' FOR line IN lines], lambda id: id NOT IN ('', '0')), []) AS product_ids,
    nullif(list_filter([line ->> 'name' FOR line IN lines], lambda name: name <> ''), []) AS product_names,
    {{amount {{member total}}}} AS order_total, {{member currency}} AS currency,
    coalesce(nullif({{member payment_method_title}}, ''), {{member payment_method}}) AS payment_method
FROM decoded
