SELECT id AS subscription_id, row_number() OVER (ORDER BY id DESC) AS row_no, ceil(row_no / 20)::BIGINT AS page,
    ceil(count(*) OVER () / 20)::BIGINT AS total_pages, status, last_order_date
FROM {{current subscription_docs}}
LEFT JOIN (SELECT email, max(date_created) AS last_order_date FROM {{order_summaries}} GROUP BY email)
    ON email = {{email_key billing.email}}
