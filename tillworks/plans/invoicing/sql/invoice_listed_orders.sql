SELECT invoice_number, invoice_date, {{title_case billing.company}} AS company,
    {{title_case concat(billing.first_name, ' ', billing.last_name)}} AS customer_name,
    {{title_case billing.address_1}} AS address, coalesce(billing.postcode, '') AS postcode,
    {{title_case billing.city}} AS city, country_name, vat_rate, subtotal, shipping_total, gross AS total, vat
FROM {{invoices_of_all_orders}}
WHERE invoice_number IN (SELECT order_id FROM service_requests WHERE kind = 'invoice_order')
