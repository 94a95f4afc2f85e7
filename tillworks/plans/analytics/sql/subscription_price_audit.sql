WITH audited AS (
    SELECT *, concat(billing.first_name, ' ', billing.last_name) AS customer_name FROM {{current subscription_docs}}
    WHERE status = 'active' AND id NOT IN (4889, 7074, 34540)
)
SELECT id AS subscription_id, line_no, customer_name, line.name AS product, coalesce({{unit_price line.price}}, 0) AS price
FROM {{lines audited; line_items}}
WHERE price <> 29.99
UNION ALL
SELECT id, 0, customer_name, 'Totaal', {{amount_or_zero total}}::DECIMAL(18, 6)
FROM audited
WHERE {{amount_or_zero total}} <> {{sum_of_amounts line_items; subtotal}} + {{amount_or_zero shipping_total}}
