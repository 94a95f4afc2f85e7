-- Each monitor run once, with the first probe that connected.
SELECT DISTINCT ON (run_id) *, list_filter(probes, lambda probe: probe.connected)[1] AS answer,
    monitor = 'webhooks' AND failure IS NULL AND list_code IS NOT DISTINCT FROM 200 AS listed
FROM monitor_runs
