WITH forwarded AS (
    SELECT judged.order_id, requested_at, ship_date, 'blocked' AS held
    FROM {{fulfilment_eligibility}} AS judged JOIN service_requests USING (request_id)
    WHERE outcome = 'eligible'
)
SELECT id AS order_id, status, forwarded.order_id::VARCHAR AS fulfilment_order_id, held AS fulfilment_status,
    requested_at AS fulfilment_created_at, ship_date AS fulfilment_ship_date
FROM {{current order_docs}} LEFT JOIN forwarded ON forwarded.order_id = id
