SELECT contact_id, first(value_before ORDER BY received_at, delivery_id) AS start_value,
    count(*) FILTER (delta = 1) AS increases, count(*) FILTER (delta = -1) AS decreases,
    last(value_after ORDER BY received_at, delivery_id) AS final_value,
    CASE WHEN {{field_entry 21}} IS NULL THEN 'POST' ELSE 'PUT' END AS method
FROM {{subscription_counter_history}} JOIN crm_contacts USING (contact_id)
GROUP BY ALL
