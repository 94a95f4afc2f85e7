-- The orders as a list shows them, with their place in it.
SELECT order_id, date_created, status, total,
    CASE status WHEN 'completed' THEN 'Voltooid' WHEN 'processing' THEN 'In behandeling' WHEN 'on-hold' THEN 'On-hold'
        WHEN 'pending' THEN 'In afwachting' WHEN 'cancelled' THEN 'Geannuleerd' WHEN 'failed' THEN 'Mislukt'
        WHEN 'refunded' THEN 'Terugbetaald' ELSE status END AS status_display,
    customer_name, row_no
FROM {{order_listing}}
