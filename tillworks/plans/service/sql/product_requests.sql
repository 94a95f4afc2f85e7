-- Each subscription with the last request that lists products for it.
SELECT subscription_id, request_id, products, request.shipping_lines AS requested_shipping,
    line_items, subscription.shipping_lines AS existing_shipping
FROM service_requests AS request JOIN {{current subscription_docs}} AS subscription ON id = subscription_id
WHERE kind = 'edit_products' AND len(products) > 0
QUALIFY request_id = max(request_id) OVER (PARTITION BY subscription_id)
