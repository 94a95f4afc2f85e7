-- The deliveries whose billing address the CRM knows, with that contact.
FROM {{deliveries}} JOIN {{contacts_by_email}} ON address = {{email_key {{member billing.email}}}}
