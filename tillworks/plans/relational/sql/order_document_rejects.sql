WITH checked AS (
    SELECT fetch_id, 'order' AS element, 0 AS line_no, id,
        [CASE WHEN {{time date_created}} IS NULL THEN 'bad_created' END,
         CASE WHEN {{time date_modified}} IS NULL THEN 'bad_modified' END] AS found
    FROM order_docs
    UNION ALL
    SELECT fetch_id, 'line', line_no, id,
        [CASE WHEN line.id IS NULL OR line.id = 0 THEN 'no_id' END,
         CASE WHEN line.name IS NULL OR line.name = '' THEN 'no_name' END,
         CASE WHEN line.quantity IS NULL OR line.quantity < 1 THEN 'bad_quantity' END]
    FROM {{lines order_docs; line_items}}
    UNION ALL
    SELECT fetch_id, 'shipping', line_no, id, [CASE WHEN line.id IS NULL OR line.id = 0 THEN 'no_id' END]
    FROM {{lines order_docs; shipping_lines}}
)
SELECT fetch_id, element, line_no, id AS order_id, list_filter(found, lambda reason: reason IS NOT NULL) AS reasons
FROM checked
WHERE len(reasons) > 0
