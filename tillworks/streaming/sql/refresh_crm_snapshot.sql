-- A refresh in between changes nothing, so the last snapshot is the first with the calls of all deliveries.
WITH calls AS MATERIALIZED {{crm_calls_stream}}, entries AS (
    SELECT contact_id, field, value FROM (
        SELECT contact_id, line.field AS field, line.value AS value, line_no FROM {{lines crm_contacts; field_values}}
        UNION ALL SELECT contact_id, field, value, 0 FROM calls
    ) WHERE field IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY contact_id, field)
), fields AS (
    SELECT contact_id, list(struct_pack(field, value) ORDER BY field) AS listed FROM entries GROUP BY contact_id
), tags AS (
    SELECT contact_id, list(tag_id) AS added FROM calls GROUP BY contact_id
)
SELECT contact_id, email, coalesce(listed, []) AS field_values,
    list_sort(list_distinct(coalesce(tag_ids, []) || coalesce(added, []))) AS tag_ids
FROM crm_contacts LEFT JOIN fields USING (contact_id) LEFT JOIN tags USING (contact_id)
