SELECT {{monitoring_day monitored_at}} AS window_start, monitor_type, count(*) AS samples,
    {{quotient sum(cpu_percent); count(cpu_percent)}} AS avg_cpu,
    {{quotient sum(memory_percent); count(memory_percent)}} AS avg_memory,
    {{quotient sum(response_ms); count(response_ms)}} AS avg_response_ms,
    count(*) FILTER (status = 'critical') AS critical_count
FROM {{system_health_checks}}
GROUP BY 1, 2
