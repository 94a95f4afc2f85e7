WITH judged AS (
    SELECT request_id, order_id,
        CASE WHEN shipment_date IS NULL THEN requested_at::DATE
             WHEN regexp_full_match(shipment_date, '\d{4}-\d\d-\d\d') THEN try_cast(shipment_date AS DATE) END AS ship_date,
        CASE WHEN ship_date IS NULL THEN 'bad_date'
             WHEN ship_date < requested_at::DATE THEN 'past_date'
             WHEN id IS NULL THEN 'unknown_order'
             WHEN coalesce(placed.status, '') NOT IN ('pending', 'on-hold') THEN 'wrong_status'
             WHEN len(list_filter(meta_data, lambda entry: entry.key = '_monta_order_id' AND entry.value <> '')) > 0
                 THEN 'already_forwarded' END AS objection
    FROM service_requests LEFT JOIN {{current order_docs}} AS placed ON id = order_id
    WHERE kind = 'forward_order'
)
SELECT request_id, order_id, ship_date,
    coalesce(objection, CASE request_id WHEN min(request_id) OVER (PARTITION BY order_id, objection) THEN 'eligible'
        ELSE 'already_forwarded' END) AS outcome
FROM judged
