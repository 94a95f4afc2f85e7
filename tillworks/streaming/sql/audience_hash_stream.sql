SELECT delivery_id, {{hashed_field email}} AS email, {{hashed_field phone}} AS phone, {{hashed_field first_name}} AS fn,
    {{hashed_field last_name}} AS ln, {{hashed_field city}} AS ct, {{hashed_field state}} AS st,
    {{hashed_field postcode}} AS zip, {{hashed_field country}} AS country
FROM {{deliveries}}
WHERE route = 'add_new_customers_to_facebook_audience' AND {{non_blank {{member billing.email}}}} IS NOT NULL
