SELECT {{email_key email}} AS address, * FROM crm_contacts
WHERE address IS NOT NULL
QUALIFY contact_id = min(contact_id) OVER (PARTITION BY address)
