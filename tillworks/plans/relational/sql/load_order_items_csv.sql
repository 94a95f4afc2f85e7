SELECT record_id, {{id_field OrderItemID}} AS order_item_id, {{id_field OrderID}} AS order_id,
    {{field OrderItemType}} AS order_item_type, {{field OrderItemName}} AS order_item_name,
    {{id_field ProductID}} AS product_id, {{id_field VariationID}} AS variation_id, {{text_field SKU}} AS sku,
    {{integer {{raw_field Quantity}}}} AS quantity, coalesce({{amount_field LineSubtotal}}, 0) AS line_subtotal,
    coalesce({{amount_field LineSubtotalTax}}, 0) AS line_subtotal_tax,
    coalesce({{amount_field LineTotal}}, 0) AS line_total, coalesce({{amount_field LineTotalTax}}, 0) AS line_total_tax,
    {{text_field TaxClass}} AS tax_class
FROM {{export order_items}}
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND order_item_type IS NOT NULL
    AND order_item_name IS NOT NULL AND quantity >= 1
