FROM {{matched_invoice_lines status = 'completed'}}
