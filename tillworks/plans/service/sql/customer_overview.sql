WITH documents AS (
    SELECT email, order_id, date_created, status IN ('completed', 'processing') AS sold, total, margin
    FROM {{order_summaries}} LEFT JOIN {{import_order_margins}} USING (order_id)
    UNION ALL BY NAME
    SELECT {{email_key billing.email}} AS email, id AS subscription_id, status = 'active' AS active,
        {{time next_payment_date_gmt}} AS due
    FROM {{current subscription_docs}}
)
SELECT documents.email, count(order_id) AS orders, min(date_created) AS first_order_date,
    max(date_created) AS last_order_date, count(*) FILTER (sold) AS sold_orders,
    coalesce(sum(total) FILTER (sold), 0)::DECIMAL(18, 2) AS revenue, count(margin) FILTER (sold) AS costed_orders,
    (sum(margin) FILTER (sold))::DECIMAL(18, 2) AS margin, count(subscription_id) AS subscriptions,
    count(*) FILTER (active) AS active_subscriptions, min(due) FILTER (active) AS next_payment_date, contact_id
FROM documents LEFT JOIN {{contacts_by_email}} ON address = documents.email
WHERE documents.email IS NOT NULL
GROUP BY ALL
