-- The stored documents, and the fresh ones that meet a condition.
SELECT *, false AS is_fresh FROM {{stored $1}}
UNION ALL
SELECT *, true FROM {{fresh $1}} WHERE $2
