-- The label that a rule set gives the SKU.
SELECT arg_min(label, rule_id) FROM sku_rules WHERE rule_set = '$1' AND contains(sku, keyword)
