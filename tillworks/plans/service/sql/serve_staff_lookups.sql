WITH found AS (
    SELECT kind, term, subscription_id FROM {{search_subscriptions}}
    UNION SELECT kind, subscription_id::VARCHAR, subscription_id FROM service_requests WHERE kind = 'view_subscription'
)
SELECT kind, term, row_number() OVER (PARTITION BY kind, term ORDER BY subscription_id DESC)::INT AS result_rank,
    subscription_id AS record_id, customer_name,
    CASE status WHEN 'on-hold' THEN 'Gepauzeerd' WHEN 'expired' THEN 'Verlopen' ELSE status_display END AS status_display,
    CASE WHEN status IS DISTINCT FROM 'paused' THEN total END AS total, frequency, last_order_date, NULL AS line_items
FROM found JOIN {{labelled_subscriptions}} USING (subscription_id) JOIN {{subscription_listing}} USING (subscription_id)
UNION ALL
SELECT kind, term, result_rank, order_id, customer_name, status_display, labelled.total, NULL, NULL,
    {{each_line struct_pack(name := line.name, quantity := line.quantity)}}
FROM {{search_orders}} JOIN {{labelled_orders}} AS labelled USING (order_id) JOIN {{current order_docs}} ON id = order_id
