SELECT nullif(customer_id, 0) AS customer_id, {{email_key billing.email}} AS email,
    nullif(billing.first_name, '') AS first_name, nullif(billing.last_name, '') AS last_name,
    nullif(billing.phone, '') AS phone, nullif(billing.company, '') AS company,
    coalesce({{time date_created}}, {{time date_modified}}) AS date_registered
FROM {{current order_docs}}
WHERE email IS NOT NULL AND date_registered IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY date_registered, id) = 1
