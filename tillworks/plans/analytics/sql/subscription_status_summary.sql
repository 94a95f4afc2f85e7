WITH valued AS (
    SELECT coalesce(status, 'unknown') AS status, {{amount_or_zero total}} AS total,
        {{amount_or_zero shipping_total}} AS shipping
    FROM {{current subscription_docs}}
)
SELECT status,
    CASE status WHEN 'active' THEN 'Actief' WHEN 'on-hold' THEN 'On-hold' WHEN 'cancelled' THEN 'Geannuleerd'
        WHEN 'pending' THEN 'In afwachting' WHEN 'pending-cancel' THEN 'Annulering in behandeling'
        WHEN 'expired' THEN 'Verlopen' WHEN 'trash' THEN 'Verwijderd' ELSE status END AS status_display,
    count(*) AS subscriptions, sum(total)::DECIMAL(18, 2) AS total_value, sum(shipping)::DECIMAL(18, 2) AS shipping_value,
    sum(total + shipping)::DECIMAL(18, 2) AS value_with_shipping, (SELECT count(*) FROM valued) AS all_count,
    (SELECT count(*) FROM valued WHERE status = 'active') AS active_count,
    (SELECT coalesce(sum(total), 0) FROM valued WHERE status = 'active')::DECIMAL(18, 2) AS active_value,
    (SELECT coalesce(sum(total), 0) FROM valued WHERE status = 'on-hold')::DECIMAL(18, 2) AS on_hold_value
FROM valued
GROUP BY status
