-- Per key, the fresh row if there is one and else the stored row, with what happened to it.
SELECT * EXCLUDE (is_fresh),
    CASE WHEN NOT is_fresh THEN 'keep' WHEN count(*) OVER (PARTITION BY $1) > 1 THEN 'update' ELSE 'insert' END AS action
FROM candidates
QUALIFY is_fresh = max(is_fresh) OVER (PARTITION BY $1)
