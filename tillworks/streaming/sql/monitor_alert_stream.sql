WITH runs AS {{distinct_runs}}, raised AS (
    SELECT run_id, 0 AS hook_no, checked_at AS triggered_at,
        CASE WHEN current_status = 'missing' THEN 'missing' WHEN webhook_name = 'API_ERROR' THEN 'list_failed'
             ELSE 'monitor_failed' END AS cause
    FROM {{webhook_monitor_checks}} WHERE hook_no = 0
    UNION
    SELECT run_id, line_no, started_at, CASE WHEN line.retry_code IS NULL THEN 'update_failed' ELSE 'refused' END
    FROM {{lines runs; hooks}}
    WHERE listed AND list_contains(required_names, line.name) AND line.status IS DISTINCT FROM 'active'
        AND line.retry_code IS DISTINCT FROM 200
    UNION
    SELECT run_id, 0, monitored_at, CASE status WHEN 'critical' THEN 'host' ELSE 'app' END
    FROM {{system_health_checks}} WHERE status IN ('critical', 'unhealthy', 'unreachable')
)
SELECT run_id, cause, hook_no, triggered_at,
    CASE cause WHEN 'list_failed' THEN 'api_failure' WHEN 'host' THEN 'vm_critical' WHEN 'app' THEN 'app_error'
        ELSE 'webhook_down' END AS alert_type,
    CASE cause WHEN 'monitor_failed' THEN 'critical' WHEN 'refused' THEN 'medium' ELSE 'high' END AS severity
FROM raised
