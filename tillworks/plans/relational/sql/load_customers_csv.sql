SELECT record_id, {{id_field CustomerID}} AS customer_id, lower({{text_field Email}}) AS email,
    {{text_field FirstName}} AS first_name, {{text_field LastName}} AS last_name,
    nullif(CASE WHEN regexp_matches({{field Phone}}, '^(00|\+)') THEN '+' ELSE '' END
        || regexp_replace(regexp_replace({{field Phone}}, '^00', ''), '\D', '', 'g'), '') AS phone,
    {{text_field Company}} AS company, {{time_field DateRegistered}} AS date_registered
FROM {{export customers}}
WHERE email IS NOT NULL AND date_registered IS NOT NULL
