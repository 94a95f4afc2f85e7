WITH due AS (
    SELECT invoice_number, account_email,
        CASE WHEN account_email IS NULL THEN 'listed' WHEN is_listed THEN 'both' ELSE 'monthly' END AS origin
    FROM (SELECT invoice_number, account_email FROM {{monthly_invoice_run}})
    FULL JOIN (SELECT invoice_number, true AS is_listed FROM {{invoice_listed_orders}}) USING (invoice_number)
), nested AS (
    SELECT order_id AS invoice_number, count(*) - count(batch) AS unmatched,
        list(struct_pack(line_no, description, label, quantity, price, subtotal, batch) ORDER BY line_no) AS listed
    FROM {{matched_invoice_lines true}} GROUP BY order_id
)
SELECT invoice_number, origin, account_email, invoice_date, {{title_case billing.company}} AS company,
    {{title_case concat(billing.first_name, ' ', billing.last_name)}} AS customer_name,
    {{title_case billing.address_1}} AS address, coalesce(billing.postcode, '') AS postcode,
    {{title_case billing.city}} AS city, country_name, vat_rate, subtotal, shipping_total, gross AS total, vat,
    coalesce(listed, []) AS lines, coalesce(unmatched, 0) AS lines_without_batch
FROM due JOIN {{invoices_of_all_orders}} USING (invoice_number) LEFT JOIN nested USING (invoice_number)
