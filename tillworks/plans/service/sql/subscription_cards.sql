SELECT id AS subscription_id, billing.first_name || ' ' || billing.last_name AS customer_name,
    CASE status WHEN 'active' THEN 'Actief' WHEN 'on-hold' THEN 'Gepauzeerd' WHEN 'cancelled' THEN 'Geannuleerd'
        WHEN 'pending' THEN 'In afwachting' WHEN 'expired' THEN 'Verlopen' ELSE status END AS status_display,
    split_part(coalesce(next_payment_date_gmt, ''), 'T', 1) AS next_payment_day,
    coalesce(strftime({{time next_payment_date_gmt}}, '%d %B %Y %H:%M'), next_payment_date_gmt, '') AS next_payment_display,
    coalesce(strftime({{time next_payment_date_gmt}} + INTERVAL 1 HOUR, '%H:%M'), '00:00') AS next_payment_clock,
    {{amount_or_zero total}}::VARCHAR AS total_display, {{sum_of_amounts shipping_lines; total}} AS shipping_cost,
    coalesce(list_transform(shipping_lines, lambda line: coalesce(line.method_title, 'Onbekend')), []) AS shipping_methods
FROM {{current subscription_docs}}
WHERE id IN (SELECT subscription_id FROM service_requests WHERE kind = 'view_subscription')
