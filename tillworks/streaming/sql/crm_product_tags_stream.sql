WITH mixes AS (
    SELECT contact_id, delivery_id, received_at, tag_ids, bool_or(category = 'Challenge') AS challenge,
        bool_or(category = 'Originals') AS originals, bool_or(category = 'Starter') AS starter,
        bool_or(category = 'Frisdrank') AS soda
    FROM {{contact_lines add_ac_product_tag}}
    GROUP BY ALL
), tags AS (
    SELECT *, unnest(CASE WHEN challenge THEN [101, CASE WHEN soda THEN 137 END]
        WHEN originals THEN [102, CASE WHEN starter THEN 136 END, CASE WHEN soda THEN 137 END]
        WHEN starter THEN [114, CASE WHEN soda THEN 138 END] WHEN soda THEN [112] END) AS tag_id
    FROM mixes
)
SELECT contact_id, tag_id, count(*) AS deliveries, min(received_at) AS first_received_at,
    NOT coalesce(list_contains(tag_ids, tag_id), false) AS is_new
FROM tags
WHERE tag_id IS NOT NULL
GROUP BY ALL
