FROM {{webhook_monitor_checks}} ORDER BY checked_at DESC, run_id DESC, hook_no, webhook_name LIMIT 50
