WITH shop AS (
    SELECT {{email_key billing.email}} AS address, count(*) AS running FROM {{current subscription_docs}}
    WHERE status IN ('active', 'processing', 'on-hold') AND address IS NOT NULL GROUP BY 1
)
SELECT address AS email, contact_id, {{counter_value}} AS crm_count, coalesce(running, 0) AS shop_count,
    crm_count - shop_count AS difference
FROM {{contacts_by_email}} FULL JOIN shop USING (address)
WHERE difference <> 0
