WITH decoded AS (
    SELECT delivery_id, route, has_payload, coalesce({{member status}}, '') AS status,
        coalesce({{member payment_method_title}}, '') AS paid_by,
        CASE route WHEN 'add_product' THEN {{member contact.email}} ELSE {{member billing.email}} END AS sender,
        route IN ('update_ac_product_fields', 'add_ac_product_tag', 'increase_ac_abo_field', 'decrease_ac_abo_field',
            'add_abo_tag') AS for_crm
    FROM {{deliveries}}
)
SELECT delivery_id, route,
    CASE WHEN NOT for_crm AND route NOT IN ('move_next_payment_date', 'add_new_customers_to_facebook_audience', 'add_product')
             THEN 'unknown_route'
         WHEN NOT has_payload THEN 'invalid_payload'
         WHEN route = 'increase_ac_abo_field' AND status NOT IN ('active', 'processing', 'on-hold')
           OR route = 'decrease_ac_abo_field' AND status NOT IN ('expired', 'cancelled', 'pending-cancel')
           OR route = 'add_abo_tag' AND status NOT IN ('active', 'processing')
           OR route = 'move_next_payment_date' AND paid_by NOT IN ('iDEAL', 'Bancontact') THEN 'no_action'
         WHEN route <> 'move_next_payment_date' AND {{email_key sender}} IS NULL THEN 'no_email'
         WHEN for_crm AND contact_id IS NULL THEN 'no_contact'
         ELSE 'dispatched' END AS outcome,
    CASE WHEN for_crm AND outcome = 'dispatched' THEN contact_id END AS contact_id
FROM decoded LEFT JOIN {{contacts_by_email}} ON address = {{email_key sender}}
