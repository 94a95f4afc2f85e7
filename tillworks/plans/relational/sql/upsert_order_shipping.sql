WITH candidates AS (
    SELECT id AS order_id, line.id AS shipping_item_id,
        coalesce(nullif(line.method_title, ''), nullif(line.method_id, ''), 'shipping') AS shipping_method,
        {{amount_or_zero line.total}} AS shipping_cost, {{amount_or_zero line.total_tax}} AS shipping_tax, is_fresh
    FROM {{lines {{orders_for_upsert}}; shipping_lines}}
    WHERE line.id <> 0
    QUALIFY line_no = max(line_no) OVER (PARTITION BY fetch_id, line.id)
)
FROM {{merged order_id, shipping_item_id}}
