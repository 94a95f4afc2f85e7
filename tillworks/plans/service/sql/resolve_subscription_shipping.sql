SELECT subscription_id, request_id,
    CASE WHEN len(requested_shipping) > 0 THEN 'requested' WHEN len(existing_shipping) > 0 THEN 'existing'
         ELSE 'default' END AS origin,
    nullif(existing_shipping[1].id, 0) AS line_id,
    CASE origin WHEN 'existing' THEN existing_shipping[1].method_id
         ELSE coalesce(requested_shipping[1].method_id, 'flat_rate') END AS method_id,
    CASE origin WHEN 'existing' THEN existing_shipping[1].method_title
         ELSE coalesce(requested_shipping[1].method_title, 'Verzendkosten') END AS method_title,
    CASE origin WHEN 'existing' THEN {{amount_or_zero existing_shipping[1].total}}
         ELSE {{amount_or_zero requested_shipping[1].total}} END AS total
FROM {{product_requests}}
