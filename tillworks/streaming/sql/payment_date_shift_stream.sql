WITH events AS (
    SELECT delivery_id, nullif({{integer {{member id}}}}, 0) AS subscription_id,
        {{member payment_method_title}} AS paid_by, {{member next_payment_date_gmt}} AS written,
        CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN {{time written}} END AS due
    FROM {{deliveries}}
    WHERE route = 'move_next_payment_date' AND has_payload
)
SELECT delivery_id, subscription_id,
    CASE WHEN coalesce(paid_by, '') NOT IN ('iDEAL', 'Bancontact') THEN 'no_action'
         WHEN subscription_id IS NULL OR due IS NULL THEN 'error' ELSE 'moved' END AS outcome,
    CASE WHEN outcome = 'moved' THEN due END AS old_next_payment, old_next_payment - INTERVAL 7 DAY AS new_next_payment
FROM events
