WITH candidates AS {{both_pulls subscription_docs; true}}
SELECT id AS subscription_id, action, status, billing_interval, billing_period, {{amount total}} AS total,
    {{time next_payment_date_gmt}} AS next_payment_date, {{time end_date_gmt}} AS end_date,
    {{each_line coalesce(line.quantity, filler)}} AS lineitems_quantity,
    {{each_line coalesce({{amount line.subtotal}}, filler)}} AS lineitems_subtotal,
    {{each_line coalesce({{amount line.total}}, filler)}} AS lineitems_total,
    {{each_line coalesce({{unit_price line.price}}, filler)}} AS lineitems_price,
    {{each_line coalesce(line.product_id, filler)}} AS lineitems_product_id
FROM (SELECT *, CASE WHEN action <> 'keep' THEN 0 END AS filler FROM {{merged id}})
