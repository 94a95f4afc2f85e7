SELECT id AS order_id, fetch_id, fetches, status, billing.email AS billing_email, {{amount total}} AS total,
    {{time date_created}} AS date_created, {{time date_modified}} AS date_modified,
    {{each_line line.product_id}} AS lineitems_product_id, {{each_line line.quantity}} AS lineitems_quantity
FROM {{current order_docs}} JOIN (SELECT id, count(*) AS fetches FROM order_docs GROUP BY id) USING (id)
