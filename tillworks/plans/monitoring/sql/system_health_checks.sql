WITH runs AS (FROM {{distinct_runs}} WHERE monitor = 'system')
SELECT run_id, 'vm_health' AS monitor_type, started_at AS monitored_at,
    CASE WHEN cpu_percent > 90 OR memory_percent > 90 THEN 'critical'
         WHEN cpu_percent > 75 OR memory_percent > 80 THEN 'warning' ELSE 'healthy' END AS status,
    cpu_percent, memory_percent, {{quotient disk_used * 100; disk_total}} AS disk_percent,
    NULL AS endpoint, NULL AS status_code, NULL AS response_ms, coalesce(environment, 'development') AS environment
FROM runs
UNION ALL
SELECT run_id, 'webhook_app', started_at,
    CASE WHEN answer IS NULL THEN 'unreachable' WHEN answer.status_code < 500 THEN 'healthy' ELSE 'unhealthy' END,
    NULL, NULL, NULL, answer.endpoint, answer.status_code, answer.response_ms, coalesce(environment, 'development')
FROM runs
