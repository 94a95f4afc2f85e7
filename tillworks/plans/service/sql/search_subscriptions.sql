SELECT kind, term, id AS subscription_id, status, billing.email AS billing_email,
    min(customer_id) OVER (PARTITION BY kind, term) AS first_customer_id
FROM (SELECT *, {{words needle}} AS parts FROM {{searches}} WHERE starts_with(kind, 'subscription_'))
JOIN {{current subscription_docs}} ON CASE kind
    WHEN 'subscription_email' THEN contains(lower(billing.email), needle)
    WHEN 'subscription_name' THEN contains(lower(billing.first_name), needle) OR contains(lower(billing.last_name), needle)
        OR len(parts) > 1 AND contains(lower(billing.first_name), parts[1])
            AND contains(lower(billing.last_name), array_to_string(parts[2:], ' '))
    END
