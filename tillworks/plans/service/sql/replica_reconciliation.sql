WITH replica AS (
    SELECT order_id, created_date FROM {{restore_serving_orders}} WHERE created_date >= '2024-03-01'
), source_months AS (
    SELECT {{month date_created}} AS month, count(*) AS source_count, min({{time date_created}}) AS source_earliest,
        max({{time date_created}}) AS source_latest,
        count(*) FILTER (NOT EXISTS (FROM replica WHERE order_id = id)) AS missing
    FROM {{current order_docs}} WHERE {{time date_created}} >= '2024-03-01' GROUP BY 1
), replica_months AS (
    SELECT date_trunc('month', created_date)::DATE AS month, count(*) AS replica_count,
        min(created_date) AS replica_earliest, max(created_date) AS replica_latest
    FROM replica GROUP BY 1
)
SELECT month, coalesce(source_count, 0) AS source_count, source_earliest, source_latest,
    coalesce(replica_count, 0) AS replica_count, replica_earliest, replica_latest, coalesce(missing, 0) AS missing_in_replica
FROM source_months FULL JOIN replica_months USING (month)
