WITH candidates AS {{both_pulls order_docs; {{time date_created}} > '2025-03-13 09:00'}}
SELECT id AS order_id, action, status, billing.email AS billing_email, {{amount total}} AS total,
    {{time date_created}} AS date_created, {{time date_modified}} AS date_modified,
    {{each_line line.id}} AS lineitems_id, {{each_line line.quantity}} AS lineitems_quantity,
    {{each_line {{amount line.total}}}} AS lineitems_total,
    coalesce(list_transform(coupon_lines, lambda coupon: coupon.code), []) AS discount_code
FROM {{merged id}}
