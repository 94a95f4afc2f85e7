WITH placed AS (
    SELECT id, {{month date_created}} AS month, {{amount total}} AS total FROM {{current order_docs}}
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM placed
)
SELECT month, count(id) AS order_count, coalesce(sum(total), 0)::DECIMAL(18, 2) AS total_value
FROM calendar LEFT JOIN placed USING (month)
GROUP BY month
