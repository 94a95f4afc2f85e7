WITH runs AS {{distinct_runs}}, found AS (
    SELECT run_id, CASE WHEN failure IS NULL THEN 'API_ERROR' ELSE 'MONITOR_ERROR' END AS webhook_name, 0 AS hook_no,
        started_at AS checked_at, 0::BIGINT AS webhook_id, NULL AS previous_status, 'error' AS current_status,
        NULL AS action_taken
    FROM runs WHERE monitor = 'webhooks' AND NOT listed
    UNION
    SELECT run_id, line, 0, started_at, 0, NULL, 'missing', NULL FROM {{lines runs; required_names}}
    WHERE listed AND NOT list_contains(coalesce([hook.name FOR hook IN hooks], []), line)
    UNION
    SELECT run_id, line.name, line_no, started_at, line.id, NULL, 'active', 'already_active' FROM {{lines runs; hooks}}
    WHERE listed AND list_contains(required_names, line.name) AND line.status = 'active'
    UNION
    SELECT run_id, line.name, line_no, started_at, line.id, coalesce(line.status, 'unknown'),
        CASE WHEN line.retry_code = 200 THEN 'active' WHEN line.retry_code IS NULL THEN 'error'
             ELSE coalesce(line.status, 'unknown') END,
        CASE WHEN line.retry_code = 200 THEN 'reactivated' ELSE 'failed_to_reactivate' END
    FROM {{lines runs; hooks}}
    WHERE listed AND list_contains(required_names, line.name) AND line.status IS DISTINCT FROM 'active'
)
SELECT *, coalesce(previous_status NOT IN ('', current_status), false) AS status_changed FROM found
