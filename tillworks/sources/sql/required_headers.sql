SELECT export_name, regexp_extract_all(headers, '\w+') AS required FROM (VALUES
    ('customers', 'CustomerID Email FirstName LastName Phone Company DateRegistered'),
    ('orders', 'OrderID OrderDate OrderStatus OrderModified CustomerUserID OrderKey OrderTotal OrderTax
        OrderShipping OrderShippingTax Currency PaymentMethod CreatedVia BillingEmail BillingPhone
        BillingFirstName BillingLastName BillingCompany BillingAddress1 BillingAddress2 BillingCity
        BillingPostcode BillingCountry ShippingFirstName ShippingLastName ShippingCompany ShippingAddress1
        ShippingAddress2 ShippingCity ShippingPostcode ShippingCountry'),
    ('order_items', 'OrderItemID OrderID OrderItemType OrderItemName ProductID VariationID SKU Quantity
        LineSubtotal LineSubtotalTax LineTotal LineTotalTax TaxClass'),
    ('order_shipping', 'ShippingItemID OrderID ShippingMethod ShippingCost ShippingTax'),
    ('products', 'ProductID Name Status ProductTypeTaxonomyID SKU RegularPrice SalePrice TaxClass CreatedDate
        ModifiedDate ProductType'),
    ('subscriptions', 'SubscriptionID Status CustomerID BillingEmail BillingInterval BillingPeriod StartDate
        NextPaymentDate EndDate'),
    ('subscription_items', 'SubscriptionItemID SubscriptionID SubscriptionItemType SubscriptionItemName ProductID
        VariationID ProductSKU Quantity LineSubtotal LineSubtotalTax LineTotal LineTotalTax TaxClass LineTaxData'),
    ('subscription_shipping', 'SubscriptionShippingID SubscriptionID ShippingMethodName ShippingCost ShippingTax'),
    ('serving_orders', 'id created_date billing_first_name billing_last_name billing_city billing_country line_items')
) AS exports(export_name, headers)
