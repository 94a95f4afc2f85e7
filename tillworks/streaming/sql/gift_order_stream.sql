WITH events AS (
    SELECT delivery_id, {{member contact.email}} AS sender, {{member contact.first_name}} AS name,
        coalesce({{integer {{form_value query_string; 'product_id'}}}}, 107586) AS product_id
    FROM {{deliveries}}
    WHERE route = 'add_product' AND has_payload
), accounts AS (
    SELECT {{email_key email}} AS address, min(id) AS account FROM {{current customer_docs}} WHERE role = 'customer' GROUP BY 1
)
SELECT delivery_id,
    CASE WHEN {{non_blank sender}} IS NULL THEN 'no_email' WHEN id IS NULL THEN 'unknown_product' ELSE 'created' END AS outcome,
    CASE WHEN outcome <> 'no_email' THEN sender END AS email, coalesce({{non_blank name}}, ' ') AS first_name, product_id,
    CASE WHEN outcome = 'created' THEN coalesce(account, 0) END AS customer_id
FROM events
LEFT JOIN accounts ON address = {{email_key sender}}
LEFT JOIN (SELECT DISTINCT id FROM product_docs) ON id = product_id
