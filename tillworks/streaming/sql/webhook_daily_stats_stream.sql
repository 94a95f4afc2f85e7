SELECT {{monitoring_day checked_at}} AS window_start, webhook_name, count(*) AS checks,
    count(*) FILTER (status_changed) AS status_changes, count(*) FILTER (action_taken = 'reactivated') AS reactivations,
    count(*) FILTER (current_status = 'error' AND hooks[hook_no].retry_code IS NULL) AS errors
FROM {{webhook_monitor_checks}} JOIN {{distinct_runs}} USING (run_id)
GROUP BY 1, 2
