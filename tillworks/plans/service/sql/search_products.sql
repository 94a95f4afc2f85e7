SELECT term, row_number() OVER (PARTITION BY term ORDER BY name NULLS LAST, id)::INT AS result_rank,
    id AS product_id, name, sku, {{amount_or_zero price}} AS price
FROM (SELECT DISTINCT term FROM service_requests WHERE kind = 'product_search' AND length(term) >= 2)
JOIN {{current product_docs}} ON contains(lower(name), lower(term)) OR contains(lower(sku), lower(term))
QUALIFY result_rank <= 50
