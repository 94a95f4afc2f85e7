-- The subscriptions as a list shows them.
SELECT id AS subscription_id, billing.first_name || ' ' || billing.last_name AS customer_name,
    CASE status WHEN 'active' THEN 'Actief' WHEN 'on-hold' THEN 'On-hold' WHEN 'cancelled' THEN 'Geannuleerd'
        WHEN 'pending' THEN 'In afwachting' ELSE status END AS status_display,
    billing_interval || CASE billing_period WHEN 'day' THEN ' dagen' WHEN 'week' THEN ' weken'
        WHEN 'month' THEN ' maanden' WHEN 'year' THEN ' jaar' ELSE '' END AS frequency,
    {{amount total}} AS total
FROM {{current subscription_docs}}
