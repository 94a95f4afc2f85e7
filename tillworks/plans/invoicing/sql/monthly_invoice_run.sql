WITH accounts AS (
    SELECT {{email_key email}} AS account_email, id AS customer_id FROM {{current customer_docs}}
    WHERE role IN ('customer', 'subscriber')
        AND account_email IN (SELECT {{email_key term}} FROM service_requests WHERE kind = 'invoice_customer')
    QUALIFY row_number() OVER (PARTITION BY account_email ORDER BY role, id) = 1
)
SELECT invoice_number, account_email, customer_id, invoice_date, country_name, vat_rate, subtotal, shipping_total,
    gross AS total, vat
FROM {{invoices_of_all_orders}} JOIN accounts USING (customer_id)
WHERE status = 'completed' AND month = '2025-02-01'
