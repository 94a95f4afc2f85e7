SELECT id AS subscription_id,
    count(order_id) OVER (PARTITION BY id ORDER BY placed.date_created DESC NULLS LAST, order_id DESC)::INT AS order_rank,
    order_id, placed.date_created, placed.status AS order_status, placed.total
FROM {{current subscription_docs}}
LEFT JOIN {{order_summaries}} AS placed ON email = {{email_key billing.email}}
QUALIFY order_rank <= 50
