WITH steps AS (
    SELECT delivery_id, contact_id, received_at, {{counter_value}} AS opening,
        CASE WHEN route = 'increase_ac_abo_field' AND {{member status}} IN ('active', 'processing', 'on-hold') THEN 1
             WHEN route = 'decrease_ac_abo_field' AND {{member status}} IN ('expired', 'cancelled', 'pending-cancel') THEN -1
        END AS delta
    FROM {{contact_deliveries}}
), histories AS (
    SELECT *, list_prepend(opening, list(delta) OVER (PARTITION BY contact_id ORDER BY received_at, delivery_id)) AS moves
    FROM steps WHERE delta IS NOT NULL
)
SELECT delivery_id, contact_id, received_at, delta,
    list_reduce(moves[1:-2], lambda counter, step: greatest(counter + step, 0)) AS value_before,
    list_reduce(moves, lambda counter, step: greatest(counter + step, 0)) AS value_after
FROM histories
