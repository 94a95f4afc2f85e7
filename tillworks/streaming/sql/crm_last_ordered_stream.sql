WITH ordered AS (
    SELECT contact_id, delivery_id, received_at, field_values,
        coalesce(string_agg('P_' || family, ',' ORDER BY line_no), '') AS last_ordered
    FROM {{contact_lines update_ac_product_fields}}
    GROUP BY ALL
    HAVING bool_or(family IS NOT NULL OR discounted OR bump OR upsell)
)
SELECT contact_id, delivery_id, last_ordered, CASE WHEN {{field_entry 13}} IS NULL THEN 'POST' ELSE 'PUT' END AS method
FROM ordered
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY received_at DESC, delivery_id DESC) = 1
