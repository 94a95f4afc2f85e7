SELECT order_id, row_number() OVER (ORDER BY date_created DESC NULLS LAST, order_id DESC) AS row_no,
    ceil(row_no / 20)::BIGINT AS page, ceil(count(*) OVER () / 20)::BIGINT AS total_pages,
    date_created, status, total, customer_name
FROM {{order_summaries}}
