SELECT listed.*, last_order_date
FROM {{labelled_subscriptions}} AS listed JOIN {{subscription_listing}} USING (subscription_id)
WHERE page = 1
