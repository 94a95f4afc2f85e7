WITH dated AS (
    SELECT id AS subscription_id, coalesce(nullif(status, ''), 'unknown') AS status,
        nullif(customer_id, 0) AS customer_id, nullif(billing.email, '') AS billing_email,
        coalesce(billing_interval, 0) AS billing_interval, coalesce(nullif(billing_period, ''), 'month') AS billing_period,
        coalesce({{time coalesce(nullif(date_created_gmt, ''), start_date_gmt)}},
                 {{time coalesce(nullif(date_created, ''), start_date)}}) AS start_date,
        coalesce({{time coalesce(nullif(next_payment_date_gmt, ''), next_payment_gmt)}},
                 {{time coalesce(nullif(next_payment_date, ''), next_payment_gmt)}}) AS next_payment_date,
        coalesce({{time coalesce(nullif(end_date_gmt, ''), date_completed_gmt)}},
                 {{time coalesce(nullif(end_date, ''), date_completed)}}) AS end_date,
        is_fresh
    FROM {{both_pulls subscription_docs; true}}
), candidates AS (
    FROM dated WHERE start_date IS NOT NULL
)
FROM {{merged subscription_id}}
