FROM {{labelled_subscriptions}} ORDER BY subscription_id DESC LIMIT 5
