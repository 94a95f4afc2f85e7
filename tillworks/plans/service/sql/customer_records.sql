FROM (
    SELECT email, 'order' AS kind, order_id AS record_id, status FROM {{order_summaries}}
    UNION ALL SELECT {{email_key billing.email}}, 'subscription', id, status FROM {{current subscription_docs}}
) WHERE email IS NOT NULL
