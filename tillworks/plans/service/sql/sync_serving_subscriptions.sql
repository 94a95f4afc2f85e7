WITH labelled AS (
    SELECT id, status,
        CASE status WHEN 'active' THEN 'Actief' WHEN 'on-hold' THEN 'In afwachting'
            WHEN 'pending' THEN 'In afwachting van betaling' WHEN 'cancelled' THEN 'Geannuleerd'
            WHEN 'expired' THEN 'Verlopen' WHEN 'pending-cancel' THEN 'Wordt geannuleerd'
            WHEN 'paused' THEN 'Gepauzeerd' ELSE status END AS status_display,
        customer_id, billing.first_name AS billing_first_name, billing.last_name AS billing_last_name,
        billing.email AS billing_email, billing.address_1 AS billing_address_1, billing.address_2 AS billing_address_2,
        billing.postcode AS billing_postcode, billing.city AS billing_city, billing.country AS billing_country,
        {{time date_created}} AS date_created, {{time date_modified}} AS date_modified,
        CASE WHEN status IS DISTINCT FROM 'paused' THEN {{amount total}} END AS total,
        payment_method, payment_method_title, billing_period, billing_interval,
        billing_interval || CASE billing_period WHEN 'day' THEN ' dagen' WHEN 'week' THEN ' weken'
            WHEN 'month' THEN ' maanden' WHEN 'year' THEN ' jaar' ELSE '' END AS frequency,
        {{time start_date_gmt}} AS start_date, {{time next_payment_date_gmt}} AS next_payment_date,
        {{time end_date_gmt}} AS end_date
    FROM {{current subscription_docs}}
)
FROM labelled ORDER BY date_created DESC NULLS LAST, id DESC LIMIT 100000
