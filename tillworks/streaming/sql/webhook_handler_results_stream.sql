WITH results AS (
    SELECT delivery_id, outcome AS result FROM {{gift_order_stream}}
    UNION SELECT delivery_id, outcome FROM {{payment_date_shift_stream}}
    UNION SELECT delivery_id, 'done' FROM {{contact_lines update_ac_product_fields}}
    WHERE family IS NOT NULL OR discounted OR bump OR upsell
)
SELECT delivery_id, route, received_at, outcome,
    CASE WHEN outcome = 'dispatched'
         THEN coalesce(result, CASE route WHEN 'update_ac_product_fields' THEN 'no_products' ELSE 'done' END)
    END AS handler_result,
    CASE WHEN handler_result IN ('created', 'moved', 'done') THEN 'success' WHEN handler_result = 'no_products' THEN 'warning'
         WHEN outcome = 'no_action' THEN 'info' ELSE 'error' END AS status
FROM {{webhook_router_stream}} JOIN {{deliveries}} USING (delivery_id, route) LEFT JOIN results USING (delivery_id)
