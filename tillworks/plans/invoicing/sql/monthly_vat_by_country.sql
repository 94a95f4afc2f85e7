SELECT month, country, vat_rate, count(*) AS invoices, sum(gross)::DECIMAL(18, 2) AS gross,
    sum(vat)::DECIMAL(18, 2) AS vat, sum(gross - vat)::DECIMAL(18, 2) AS net
FROM {{invoices_of_all_orders}}
WHERE status = 'completed' AND month IS NOT NULL
GROUP BY month, country, vat_rate
