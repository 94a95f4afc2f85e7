WITH RECURSIVE pairs AS (
    SELECT DISTINCT {{email_key address}} AS email, CASE WHEN customer_id > 0 THEN customer_id END AS account
    FROM (
        SELECT billing.email AS address, customer_id FROM {{current order_docs}}
        UNION ALL SELECT billing.email, customer_id FROM {{current subscription_docs}}
        UNION ALL SELECT email, id FROM {{current customer_docs}}
    )
    WHERE email IS NOT NULL
), reaches(email, other) AS (
    SELECT email, email FROM pairs
    UNION
    SELECT reaches.email, far.email
    FROM reaches JOIN pairs AS near ON near.email = other JOIN pairs AS far ON far.account = near.account
)
SELECT reaches.email, min(other) AS cluster_email, count(DISTINCT other) AS cluster_emails,
    count(DISTINCT account) AS cluster_customer_ids
FROM reaches JOIN pairs ON pairs.email = other
GROUP BY reaches.email
