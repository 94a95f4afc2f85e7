SELECT id AS invoice_number, customer_id, status, {{month date_created}} AS month,
    coalesce(strftime({{time date_created}}, '%d-%m-%Y'), '') AS invoice_date, billing,
    coalesce(billing.country, '') AS country,
    CASE country WHEN 'NL' THEN 'Nederland' WHEN 'BE' THEN 'België' ELSE country END AS country_name,
    CASE country WHEN 'NL' THEN 9 WHEN 'BE' THEN 6 ELSE 0 END AS vat_rate,
    {{sum_of_amounts line_items; subtotal}} AS subtotal, {{amount_or_zero shipping_total}} AS shipping_total,
    {{amount_or_zero total}} AS gross, {{quotient gross * vat_rate; 100 + vat_rate}} AS vat
FROM {{current order_docs}}
