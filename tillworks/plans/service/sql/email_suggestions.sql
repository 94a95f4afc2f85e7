SELECT term, row_number() OVER (PARTITION BY term ORDER BY email)::INT AS result_rank, email
FROM (SELECT DISTINCT term FROM service_requests WHERE kind = 'email_prefix' AND length(term) >= 2)
JOIN (SELECT DISTINCT billing.email AS email FROM {{current subscription_docs}}) ON starts_with(lower(email), lower(term))
QUALIFY result_rank <= 10
