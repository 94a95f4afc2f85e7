WITH expected AS (
    SELECT order_id, unnest(['update_ac_product_fields', 'add_ac_product_tag']) AS route, date_created, email
    FROM {{order_summaries}}
    WHERE status IN ('completed', 'processing') AND date_created > '2025-01-19 09:00' AND date_created <= '2025-03-20 09:00'
)
SELECT expected.*, contact_id
FROM expected
ANTI JOIN (SELECT {{integer {{member id}}}} AS order_id, route FROM {{deliveries}}) USING (order_id, route)
LEFT JOIN {{contacts_by_email}} ON address = expected.email
