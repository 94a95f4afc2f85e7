SELECT record_id, {{id_field SubscriptionID}} AS subscription_id, coalesce({{field Status}}, 'unknown') AS status,
    {{id_field CustomerID}} AS customer_id, {{text_field BillingEmail}} AS billing_email,
    coalesce({{integer {{raw_field BillingInterval}}}}, 0) AS billing_interval,
    coalesce({{field BillingPeriod}}, 'month') AS billing_period, {{time_field StartDate}} AS start_date,
    {{time_field NextPaymentDate}} AS next_payment_date, {{time_field EndDate}} AS end_date
FROM {{export subscriptions}}
WHERE subscription_id IS NOT NULL AND start_date IS NOT NULL
