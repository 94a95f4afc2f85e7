SELECT *,
    row_number() OVER (ORDER BY list_position(['critical', 'high', 'medium'], severity), triggered_at DESC,
        run_id, cause, hook_no) AS alert_rank,
    count(*) OVER (PARTITION BY alert_type, severity) AS group_count
FROM {{monitor_alert_stream}}
WHERE run_id IN (SELECT run_id FROM monitor_runs WHERE reviewed_at IS NULL)
