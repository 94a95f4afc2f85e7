SELECT id AS subscription_id, coalesce({{non_blank status}}, 'unknown') AS status,
    nullif(customer_id, 0) AS customer_id, nullif(billing.email, '') AS billing_email,
    coalesce(billing_interval, 0) AS billing_interval, coalesce({{non_blank billing_period}}, 'month') AS billing_period,
    {{time coalesce(nullif(date_created_gmt, ''), start_date_gmt)}} AS start_date,
    {{time coalesce(nullif(next_payment_date_gmt, ''), next_payment_gmt)}} AS next_payment_date,
    {{time coalesce(nullif(end_date_gmt, ''), date_completed_gmt)}} AS end_date
FROM {{fresh subscription_docs}}
