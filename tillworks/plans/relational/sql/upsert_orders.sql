WITH candidates AS (
    SELECT id AS order_id, {{time date_created}} AS order_date, {{time date_modified}} AS order_modified,
        coalesce(nullif(status, ''), 'unknown') AS order_status, nullif(customer_id, 0) AS customer_id,
        coalesce(nullif(currency, ''), 'EUR') AS currency, {{amount_or_zero total}} AS order_total,
        {{amount_or_zero total_tax}} AS order_tax, {{time date_paid}} AS date_paid,
        {{time date_completed}} AS date_completed, billing.email AS billing_email, is_fresh
    FROM {{orders_for_upsert}}
    WHERE order_date IS NOT NULL AND order_modified IS NOT NULL
)
FROM {{merged order_id}}
