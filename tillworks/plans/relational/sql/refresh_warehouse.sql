FROM {{table_summary customers; customer_id; NULL}}
UNION ALL FROM {{table_summary products; product_id; NULL}}
UNION ALL FROM {{table_summary stock; sku; NULL}}
UNION ALL FROM {{table_summary subscriptions; subscription_id; NULL}}
UNION ALL FROM {{table_summary subscription_items; subscription_id; coalesce(sum(line_total), 0)}}
UNION ALL FROM {{table_summary subscription_shipping; subscription_id; coalesce(sum(shipping_cost), 0)}}
UNION ALL FROM {{table_summary orders; order_id; coalesce(sum(order_total), 0)}}
UNION ALL FROM {{table_summary order_items; order_id; coalesce(sum(line_total), 0)}}
UNION ALL FROM {{table_summary order_shipping; order_id; coalesce(sum(shipping_cost), 0)}}
