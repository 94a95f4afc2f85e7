-- The distinct searches with their trimmed, lower-cased term.
SELECT DISTINCT kind, term, lower({{non_blank term}}) AS needle FROM service_requests
