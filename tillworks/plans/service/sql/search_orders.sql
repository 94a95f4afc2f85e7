SELECT kind, term,
    row_number() OVER (PARTITION BY kind, term ORDER BY date_created DESC NULLS LAST, order_id DESC)::INT AS result_rank,
    order_id, date_created, status, total
FROM (FROM {{searches}} WHERE starts_with(kind, 'order_'))
JOIN {{order_summaries}} ON CASE kind
    WHEN 'order_email' THEN email = needle
    WHEN 'order_name' THEN contains(lower(first_name), needle) OR contains(lower(last_name), needle)
        OR contains(lower(customer_name), needle)
    END
QUALIFY result_rank <= 50
