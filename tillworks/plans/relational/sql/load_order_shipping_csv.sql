SELECT record_id, {{id_field ShippingItemID}} AS shipping_item_id, {{id_field OrderID}} AS order_id,
    {{field ShippingMethod}} AS shipping_method, coalesce({{amount_field ShippingCost}}, 0) AS shipping_cost,
    coalesce({{amount_field ShippingTax}}, 0) AS shipping_tax
FROM {{export order_shipping}}
WHERE shipping_item_id IS NOT NULL AND order_id IS NOT NULL AND shipping_method IS NOT NULL
