WITH accounts AS (
    SELECT id AS customer_id, {{email_key email}} AS email,
        coalesce(nullif(first_name, ''), nullif(billing.first_name, '')) AS first_name,
        coalesce(nullif(last_name, ''), nullif(billing.last_name, '')) AS last_name,
        nullif(billing.phone, '') AS phone, nullif(billing.company, '') AS company,
        coalesce({{time date_created}}, {{time date_modified}}, {{time last_order_date}}, {{time date_last_active}})
            AS date_registered,
        is_fresh, fetch_id
    FROM {{both_pulls customer_docs; true}}
    WHERE role = 'customer'
), candidates AS (
    SELECT * EXCLUDE (fetch_id) FROM accounts WHERE email IS NOT NULL AND date_registered IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY email, is_fresh)
)
FROM {{merged email}}
