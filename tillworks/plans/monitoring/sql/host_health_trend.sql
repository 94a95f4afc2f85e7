SELECT run_id, monitored_at, hostname, status, samples.cpu_percent, samples.memory_percent, disk_percent
FROM {{system_health_checks}} AS samples JOIN {{distinct_runs}} USING (run_id)
WHERE monitor_type = 'vm_health'
ORDER BY monitored_at DESC, run_id DESC
