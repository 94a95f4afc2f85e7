SELECT id AS order_id, {{time date_created}} AS date_created, status, {{amount total}} AS total,
    {{email_key billing.email}} AS email, billing.first_name AS first_name, billing.last_name AS last_name,
    billing.first_name || ' ' || billing.last_name AS customer_name
FROM {{current order_docs}}
