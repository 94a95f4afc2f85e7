WITH missing AS (
    SELECT run_id, string_agg(webhook_name, ', ' ORDER BY webhook_name) AS names FROM {{webhook_monitor_checks}}
    WHERE hook_no = 0 AND current_status = 'missing' GROUP BY run_id
), worded AS (
    SELECT alerts.*, reviewed_at, environment, CASE cause
        WHEN 'monitor_failed' THEN ['Webhook Monitor Failed', 'Algemene fout in webhook monitoring: ' || failure]
        WHEN 'list_failed' THEN ['Shop API Error', 'Failed to fetch webhooks: ' || {{spelled list_code}}]
        WHEN 'refused' THEN ['Failed to Reactivate Webhook: ' || hooks[hook_no].name,
            'Fout bij heractiveren ' || hooks[hook_no].name || ': ' || hooks[hook_no].retry_code]
        WHEN 'update_failed' THEN ['Webhook Update Failed: ' || hooks[hook_no].name,
            'Fout bij updaten webhook ' || hooks[hook_no].name]
        WHEN 'missing' THEN ['Missing Required Webhooks', 'Ontbrekende webhooks: ' || names]
        WHEN 'host' THEN ['VM Resources Critical',
            'CPU: ' || {{spelled cpu_percent}} || '%, Memory: ' || {{spelled memory_percent}} || '%']
        ELSE ['Webhook App Unhealthy', CASE WHEN answer IS NULL THEN 'App status: unreachable, Error: No endpoints responded'
            ELSE 'App status: unhealthy, Error: Unknown' END] END AS wording
    FROM {{monitor_alert_stream}} AS alerts JOIN {{distinct_runs}} USING (run_id) LEFT JOIN missing USING (run_id)
)
SELECT run_id, cause, hook_no, triggered_at, alert_type, severity, wording[1] AS title, wording[2] AS description,
    reviewed_at IS NOT NULL AS is_resolved, reviewed_at AS resolved_at, coalesce(environment, 'development') AS environment
FROM worded
