WITH requests AS {{product_requests}}, wanted AS (
    SELECT subscription_id, request_id, line_no, line.product_id AS product_id, line.quantity AS quantity,
        {{unit_price line.price}} AS price
    FROM {{lines requests; products}}
    WHERE line.product_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY subscription_id, line.product_id)
), existing AS (
    SELECT subscription_id, request_id, line_no, line.id AS line_id, line.product_id AS product_id
    FROM {{lines requests; line_items}}
)
SELECT subscription_id,
    CASE WHEN existing.line_no IS NULL THEN 'add' WHEN wanted.line_no IS NULL THEN 'remove' ELSE 'update' END AS action,
    coalesce(existing.line_no, wanted.line_no) AS line_no, request_id, line_id, product_id,
    coalesce(quantity, 0) AS quantity, coalesce(round(price * quantity, 2), 0)::DECIMAL(18, 2) AS total
FROM existing FULL JOIN wanted USING (subscription_id, request_id, product_id)
