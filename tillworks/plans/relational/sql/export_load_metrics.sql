SELECT table_name, coalesce(landed, 0) AS records,
    accepted, records - accepted AS rejected
FROM (
    SELECT 'customers' AS table_name, count(*) AS accepted FROM {{load_customers_csv}}
    UNION ALL SELECT 'products', count(*) FROM {{load_products_csv}}
    UNION ALL SELECT 'orders', count(*) FROM {{load_orders_csv}}
    UNION ALL SELECT 'order_items', count(*) FROM {{load_order_items_csv}}
    UNION ALL SELECT 'order_shipping', count(*) FROM {{load_order_shipping_csv}}
    UNION ALL SELECT 'subscriptions', count(*) FROM {{load_subscriptions_csv}}
    UNION ALL SELECT 'subscription_items', count(*) FROM {{load_subscription_items_csv}}
    UNION ALL SELECT 'subscription_shipping', count(*) FROM {{load_subscription_shipping_csv}}
)
LEFT JOIN (SELECT export_name, count(*) AS landed FROM export_records GROUP BY ALL) ON export_name = table_name
