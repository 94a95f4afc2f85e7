WITH wishes AS (
    SELECT subscription_id, count(*) AS requests, arg_max(status, request_id) FILTER (status <> '') AS new_status,
        arg_max(billing_interval, request_id) FILTER (billing_interval <> 0) AS new_interval,
        arg_max(coalesce(nullif(billing_period, ''), 'week'), request_id) FILTER (billing_interval <> 0) AS new_period,
        arg_max({{form_time next_payment_date; next_payment_time}}, request_id) AS new_payment,
        arg_max({{form_time expiry_date; expiry_time}}, request_id) AS new_end
    FROM service_requests WHERE kind = 'edit_schedule' GROUP BY 1
)
SELECT subscription_id, requests, coalesce(new_status, status) AS status,
    coalesce(new_interval, billing_interval) AS billing_interval, coalesce(new_period, billing_period) AS billing_period,
    coalesce(new_payment, {{time next_payment_date_gmt}}) AS next_payment_date,
    coalesce(new_end, {{time end_date_gmt}}) AS end_date, status AS previous_status,
    billing_interval AS previous_billing_interval, billing_period AS previous_billing_period
FROM wishes JOIN {{current subscription_docs}} ON id = subscription_id
