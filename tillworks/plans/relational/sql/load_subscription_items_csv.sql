SELECT record_id, {{id_field SubscriptionItemID}} AS subscription_item_id,
    {{id_field SubscriptionID}} AS subscription_id,
    coalesce({{field SubscriptionItemType}}, 'line_item') AS subscription_item_type,
    coalesce({{field SubscriptionItemName}}, '') AS subscription_item_name,
    {{integer {{raw_field ProductID}}}} AS product_id, {{integer {{raw_field VariationID}}}} AS variation_id,
    {{text_field ProductSKU}} AS product_sku, coalesce({{id_field Quantity}}, 1) AS quantity,
    {{amount_field LineSubtotal}} AS line_subtotal, {{amount_field LineSubtotalTax}} AS line_subtotal_tax,
    {{amount_field LineTotal}} AS line_total, {{amount_field LineTotalTax}} AS line_total_tax,
    {{text_field TaxClass}} AS tax_class, {{text_field LineTaxData}} AS line_tax_data
FROM {{export subscription_items}}
WHERE subscription_item_id IS NOT NULL AND subscription_id IS NOT NULL
