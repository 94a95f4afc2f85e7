WITH parsed AS (
    SELECT delivery_id, line_no, run_id, coalesce(list_sum([try.elapsed_ms FOR try IN attempts]), 0)::BIGINT // 1000 AS seconds,
        regexp_extract(line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) - ([A-Z]+) - (.*)', ['stamp', 'level', 'text']) AS parts
    FROM {{lines {{deliveries}}; log_lines}}
    WHERE run_id IS NOT NULL
)
SELECT delivery_id, line_no, run_id, {{time parts.stamp}} AS logged_at, parts.level AS level, {{trim parts.text}} AS message,
    CASE WHEN contains(message, 'Script ended') THEN printf('%d:%02d:%02d', seconds // 3600, seconds // 60 % 60, seconds % 60)
    END AS duration
FROM parsed
WHERE logged_at IS NOT NULL AND (level IN ('ERROR', 'CRITICAL') OR regexp_matches(message, 'Script (started|ended)'))
