WITH reached AS (
    SELECT contact_id, field_values, CASE WHEN family IS NULL THEN 0 ELSE quantity END AS units, unnest([
        CASE family WHEN 'K4' THEN 8 WHEN 'W4' THEN 9 WHEN 'M4' THEN 10 WHEN 'B12' THEN 14 WHEN 'C12' THEN 15
            WHEN 'F12' THEN 17 WHEN 'P28' THEN 18 WHEN 'S' THEN 19 WHEN 'G12' THEN 20 END,
        CASE WHEN discounted THEN 11 END, CASE WHEN bump THEN 12 END, CASE WHEN upsell THEN 22 END]) AS counter
    FROM {{contact_lines update_ac_product_fields}}
), totals AS (
    SELECT contact_id, counter, {{field_entry counter}} AS held, sum(units)::BIGINT AS added
    FROM reached WHERE counter IS NOT NULL GROUP BY ALL
)
SELECT contact_id, counter AS field, CASE WHEN held IS NOT NULL THEN coalesce({{integer held.value}}, 0) END AS old_value,
    added, coalesce(old_value, 0) + added AS new_value, CASE WHEN held IS NULL THEN 'POST' ELSE 'PUT' END AS method
FROM totals
WHERE held IS NULL OR added <> 0
