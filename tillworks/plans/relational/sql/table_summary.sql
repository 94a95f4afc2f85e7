-- The rows, distinct keys and money of one refreshed table.
SELECT '$1' AS table_name, count(*) AS row_count, count(DISTINCT $2) AS distinct_keys, ($3)::DECIMAL(18, 2) AS amount
FROM {{refresh_$1}}
