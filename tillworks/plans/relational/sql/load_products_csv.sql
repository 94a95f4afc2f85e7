SELECT record_id, {{id_field ProductID}} AS product_id, {{field Name}} AS name,
    coalesce({{field Status}}, 'unknown') AS status, {{text_field SKU}} AS sku,
    coalesce({{amount_field RegularPrice}}, 0) AS regular_price, {{amount_field SalePrice}} AS sale_price,
    {{text_field TaxClass}} AS tax_class, {{time_field CreatedDate}} AS created_date,
    {{time_field ModifiedDate}} AS modified_date, {{text_field ProductType}} AS product_type,
    {{id_field ProductTypeTaxonomyID}} AS product_type_taxonomy_id
FROM {{export products}}
WHERE product_id IS NOT NULL AND name IS NOT NULL AND created_date IS NOT NULL AND modified_date IS NOT NULL
