SELECT order_id, cost, revenue, (revenue - cost)::DECIMAL(18, 2) AS margin,
    {{quotient (revenue - cost) * 100; revenue}} AS margin_percentage, created_at, updated_at
FROM order_costs
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, revenue DESC NULLS LAST, cost DESC NULLS LAST, created_at DESC NULLS LAST) = 1
