SELECT id AS product_id, {{non_blank name}} AS name, coalesce({{non_blank status}}, 'publish') AS status,
    {{non_blank sku}} AS sku, {{amount_or_zero regular_price}} AS regular_price,
    {{amount_or_zero sale_price}} AS sale_price, {{non_blank tax_class}} AS tax_class,
    {{time date_created}} AS created_date, {{time date_modified}} AS modified_date, {{non_blank type}} AS product_type
FROM {{fresh product_docs}}
WHERE {{non_blank name}} IS NOT NULL
