WITH landed AS {{deliveries}}, tries AS (
    SELECT delivery_id, line_no, line.elapsed_ms AS elapsed_ms,
        CASE WHEN line.error_type IS NULL THEN 'success' WHEN line.error_type = 'ValueError' THEN 'invalid'
             WHEN line.error_type = 'PermissionError' THEN 'unauthorized' WHEN line_no = 6 THEN 'gave_up' END AS ending
    FROM {{lines landed; attempts}}
    WHERE has_payload
    QUALIFY count(ending) OVER (PARTITION BY delivery_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), ended AS (
    SELECT delivery_id, CASE WHEN has_payload THEN coalesce(max(ending), 'pending') ELSE 'invalid' END AS outcome,
        greatest(count(line_no) - 1, 0)::INT AS retries, coalesce(sum(elapsed_ms), 0)::BIGINT AS elapsed_ms
    FROM landed LEFT JOIN tries USING (delivery_id)
    GROUP BY delivery_id, has_payload
)
SELECT delivery_id, outcome,
    CASE outcome WHEN 'success' THEN 200 WHEN 'invalid' THEN 400 WHEN 'unauthorized' THEN 401 WHEN 'gave_up' THEN 503 END
        AS http_status,
    retries, elapsed_ms, coalesce(list_sum([least(5 * 2 ** n, 300) FOR n IN range(retries)]), 0)::BIGINT AS backoff_seconds
FROM ended
