WITH known AS (
    SELECT id AS order_id, true AS is_known FROM {{stored order_docs}}
    WHERE year({{time date_created}}) BETWEEN 2020 AND 2024
)
SELECT year(date_created)::INT AS year, count(*) - count(is_known) AS inserted, count(is_known) AS updated
FROM {{backfill_wide_orders}} LEFT JOIN known USING (order_id)
GROUP BY ALL
