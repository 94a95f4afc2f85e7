SELECT id AS customer_id, {{email_key fetches.email}} AS email, {{non_blank first_name}} AS first_name,
    {{non_blank last_name}} AS last_name, {{non_blank billing.phone}} AS phone,
    {{non_blank billing.company}} AS company, {{time date_created}} AS date_registered
FROM customer_docs AS fetches
WHERE fetched_at >= '2025-03-17' AND role IN ('customer', 'subscriber') AND {{email_key fetches.email}} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY role, fetch_id) = 1
