WITH refreshed AS {{refresh_orders}}
SELECT order_id,
    CASE WHEN action = 'keep' AND order_date >= '2025-02-18 09:00' AND bool_or(action <> 'keep') OVER ()
         THEN 'delete' ELSE action END AS action,
    order_date, order_status, order_total
FROM refreshed
