SELECT record_id, {{id_field SubscriptionShippingID}} AS subscription_shipping_id,
    {{id_field SubscriptionID}} AS subscription_id, coalesce({{field ShippingMethodName}}, '') AS shipping_method_name,
    {{amount_field ShippingCost}} AS shipping_cost, {{amount_field ShippingTax}} AS shipping_tax
FROM {{export subscription_shipping}}
WHERE subscription_shipping_id IS NOT NULL AND subscription_id IS NOT NULL
