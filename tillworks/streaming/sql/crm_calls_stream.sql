WITH field_changes AS (
    SELECT contact_id, field, new_value::VARCHAR AS value FROM {{crm_product_fields_stream}}
    UNION ALL SELECT contact_id, 13, last_ordered FROM {{crm_last_ordered_stream}}
    UNION ALL SELECT contact_id, 21, final_value::VARCHAR FROM {{subscription_counter_stream}}
), tags AS (
    FROM {{crm_product_tags_stream}} UNION ALL FROM {{subscription_tag_stream}}
)
SELECT contact_id, field, NULL::INT AS tag_id,
    CASE WHEN {{field_entry field_changes.field}}.id IS NULL THEN 'POST' ELSE 'PUT' END AS method,
    concat_ws('/', 'fieldValues', {{field_entry field_changes.field}}.id) AS resource, value
FROM field_changes JOIN crm_contacts USING (contact_id)
UNION ALL
SELECT contact_id, NULL, tag_id, 'POST', 'contactTags', NULL FROM tags WHERE is_new
