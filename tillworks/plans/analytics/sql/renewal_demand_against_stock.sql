WITH schedules AS (
    SELECT line_items, billing_period, billing_interval, {{time next_payment_date_gmt}}::DATE AS due
    FROM {{current subscription_docs}}
    WHERE status = 'active' AND billing_interval >= 1
), renewals AS (
    SELECT line_items, (due + (periods * billing_interval)::INT * CASE billing_period WHEN 'day' THEN INTERVAL 1 DAY
        WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'year' THEN INTERVAL 1 YEAR END)::DATE AS day
    FROM (SELECT *, unnest(generate_series(0, (DATE '2025-05-14' - due) // billing_interval)) AS periods FROM schedules)
), demand AS (
    SELECT {{non_blank line.sku}} AS sku, day, line.quantity AS units,
        sum(units) OVER (PARTITION BY sku ORDER BY day) AS so_far
    FROM {{lines renewals; line_items}}
    WHERE day BETWEEN '2025-03-20' AND '2025-05-14' AND units > 0 AND sku IS NOT NULL
), stock AS (
    SELECT {{trim answer ->> 'Sku'}} AS sku, {{integer answer ->> '$.Stock.StockAvailable'}} AS available
    FROM {{responses product_stock}}
    WHERE available IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT sku, sum(units)::BIGINT AS units_due, available, greatest(sum(units) - coalesce(available, 0), 0)::BIGINT AS shortfall,
    min(day) FILTER (so_far > coalesce(available, 0)) AS short_from
FROM demand LEFT JOIN stock USING (sku)
GROUP BY sku, available
