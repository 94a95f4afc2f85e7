WITH days AS (
    SELECT DATE '2025-03-01' + unnest(range(20))::INT AS snapshot_date
), states AS (
    SELECT snapshot_date, max(fetch_id) AS fetch_id FROM days JOIN subscription_docs ON fetched_at::DATE <= snapshot_date
    GROUP BY snapshot_date, id
), active AS (
    SELECT snapshot_date, coalesce(list_sum({{each_line line.quantity}}), 0) AS units,
        {{sum_of_amounts line_items; total}} AS worth, {{amount_or_zero shipping_total}} AS shipping,
        billing_interval * CASE billing_period WHEN 'day' THEN 1 / 7 WHEN 'week' THEN 1 WHEN 'month' THEN 52 / 12
            WHEN 'year' THEN 52 END AS weeks
    FROM states JOIN subscription_docs USING (fetch_id)
    WHERE status = 'active'
)
SELECT snapshot_date, coalesce(sum(units), 0)::BIGINT AS total_subscription_products,
    coalesce(avg(units), 0) AS avg_subscription_quantity, coalesce(sum(worth), 0)::DECIMAL(18, 2) AS product_total,
    coalesce(avg(worth), 0) AS avg_subscription_value, coalesce(sum(worth) / nullif(sum(units), 0), 0) AS avg_product_value,
    coalesce(sum(shipping) / nullif(sum(units), 0), 0) AS avg_shipping_paid_per_product,
    coalesce(avg(weeks), 0) AS avg_week_frequency
FROM days LEFT JOIN active USING (snapshot_date)
GROUP BY snapshot_date
