SELECT contact_id, 115 AS tag_id, count(*) AS deliveries, min(received_at) AS first_received_at,
    NOT coalesce(list_contains(tag_ids, 115), false) AS is_new
FROM {{contact_deliveries}}
WHERE route = 'add_abo_tag' AND {{member status}} IN ('active', 'processing')
GROUP BY ALL
