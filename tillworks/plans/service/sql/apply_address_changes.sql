WITH addresses AS (
    SELECT request_id, 'billing' AS side, subscription_id, billing.* FROM service_requests
    WHERE kind = 'edit_address' AND billing IS NOT NULL
    UNION ALL BY NAME
    SELECT request_id, 'shipping' AS side, subscription_id, shipping.*, 'not needed' AS email FROM service_requests
    WHERE kind = 'edit_address' AND shipping IS NOT NULL
), checked AS (
    SELECT *, list_filter(['first_name', 'last_name', 'address_1', 'city', 'postcode', 'country', 'email'],
        lambda name, place: coalesce([first_name, last_name, address_1, city, postcode, country, email][place], '') = '')
        AS missing_fields
    FROM addresses
)
SELECT request_id, side, subscription_id,
    CASE WHEN len(missing_fields) > 0 THEN 'invalid'
         WHEN NOT EXISTS (FROM subscription_docs WHERE id = subscription_id) THEN 'unknown_subscription'
         WHEN request_id = max(request_id) OVER (PARTITION BY subscription_id, side, missing_fields) THEN 'applied'
         ELSE 'superseded' END AS outcome,
    missing_fields, first_name, last_name, coalesce(company, '') AS company, address_1,
    coalesce(address_2, '') AS address_2, city, postcode, country, coalesce(state, '') AS state
FROM checked
