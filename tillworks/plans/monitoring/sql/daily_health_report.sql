WITH totals AS (
    SELECT 'active alerts' AS issue, count(*) AS total FROM {{open_alerts_ranked}}
    UNION ALL
    SELECT 'webhook reactivations', count(*) FROM {{webhook_monitor_checks}}
    WHERE checked_at >= '2025-03-19 09:00' AND action_taken = 'reactivated'
    UNION ALL
    SELECT 'critical system events', count(*) FROM {{system_health_checks}}
    WHERE monitored_at >= '2025-03-19 09:00' AND status = 'critical'
)
SELECT *, CASE WHEN total > 0 THEN total || ' ' || issue END AS message, max(total) OVER () > 0 AS notify FROM totals
