WITH candidates AS {{both_pulls order_docs; true}}, subscribers AS (
    SELECT {{email_key billing.email}} AS email, list(id ORDER BY id) AS ids, count(*) FILTER (status = 'active') AS active
    FROM {{current subscription_docs}} GROUP BY 1
)
SELECT id AS order_id, CASE action WHEN 'keep' THEN 'serving' ELSE 'live' END AS origin, status,
    {{amount total}} AS total, coalesce(ids, []) AS subscription_ids, coalesce(active, 0) AS active_subscriptions,
    margin, margin_percentage
FROM {{merged id}}
LEFT JOIN subscribers ON email = {{email_key billing.email}}
LEFT JOIN {{import_order_margins}} AS margins ON margins.order_id = id
