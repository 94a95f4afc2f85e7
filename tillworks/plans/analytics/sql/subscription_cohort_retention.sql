WITH dated AS (
    SELECT coalesce({{time coalesce(nullif(date_created_gmt, ''), start_date_gmt)}},
                    {{time coalesce(nullif(date_created, ''), start_date)}}) AS begun,
        CASE WHEN status IN ('cancelled', 'expired') THEN greatest(begun, coalesce(
            {{time coalesce(nullif(end_date_gmt, ''), date_completed_gmt)}},
            {{time coalesce(nullif(end_date, ''), date_completed)}}, {{time date_modified}})) END AS stopped,
        date_trunc('month', begun)::DATE AS cohort
    FROM {{current subscription_docs}}
    WHERE coalesce(status, '') NOT IN ('pending', 'trash') AND begun <= '2025-03-20 09:00'
), aged AS (
    SELECT cohort, unnest(range(date_diff('month', cohort, DATE '2025-03-01') + 1))::INT AS age_months,
        CASE WHEN stopped <= '2025-03-20 09:00' THEN date_diff('month', cohort, stopped) END AS age_at_end
    FROM dated
)
SELECT cohort, age_months, count(*) AS started, count(*) FILTER (age_at_end = age_months) AS ended,
    started - count(*) FILTER (age_at_end <= age_months) AS retained, retained / started AS retention
FROM aged
GROUP BY cohort, age_months
