SELECT date_trunc('month', sold_at)::DATE AS month, coalesce(family, 'unknown') AS family, count(DISTINCT id) AS orders,
    coalesce(sum(line.quantity), 0)::BIGINT AS units,
    coalesce(sum(line.quantity * coalesce(pack_size, 1)), 0)::BIGINT AS base_units,
    coalesce(sum(line.quantity) FILTER (discounted), 0)::BIGINT AS discounted_units,
    coalesce(sum(line.quantity) FILTER (list_contains(keys, '_bump_purchase')), 0)::BIGINT AS bump_units,
    coalesce(sum(line.quantity) FILTER (list_contains(keys, '_fkcart_upsell')), 0)::BIGINT AS upsell_units,
    sum({{amount_or_zero line.total}})::DECIMAL(18, 2) AS revenue
FROM (SELECT *, [entry.key FOR entry IN line.meta_data] AS keys FROM {{sold_lines}})
GROUP BY 1, 2
