WITH base_products(place, label, name) AS (
    VALUES (1, 'S', 'Starter'), (2, 'P28', 'Probiotica'), (3, 'W4', 'Waterkefir'), (4, 'K4', 'Kombucha'),
        (5, 'M4', 'Mix Originals'), (6, 'G12', 'Gember'), (7, 'C12', 'Citroen'), (8, 'B12', 'Bloem'),
        (9, 'F12', 'Frisdrank Mix')
)
SELECT sku, product_id, {{rule_label category}} AS category, {{rule_label family}} AS family,
    try_cast({{integer {{rule_label pack_size}}}} AS INT) AS pack_size, {{rule_label discount}} IS NOT NULL AS discounted,
    coalesce((SELECT arg_min(name, place) FROM sku_rules JOIN base_products USING (label)
              WHERE rule_set = 'family' AND contains(upper(sku), keyword)), 'unknown') AS base_product
FROM {{build_sku_catalog}}
