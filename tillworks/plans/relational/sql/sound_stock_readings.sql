-- The product stock responses with a SKU and twelve readable measures.
FROM (
    SELECT response_id, fetched_at, {{non_blank answer ->> 'Sku'}} AS sku, fetched_at::DATE AS stock_date,
        {{non_blank answer ->> 'Description'}} AS product_name,
        (SELECT arg_min(label, rule_id) FROM sku_rules
         WHERE rule_set = 'stock_name' AND keyword = {{trim answer ->> 'Sku'}}) AS standardised_product,
        {{integer answer ->> 'ProductId'}} AS product_id,
        {{stock_measure StockAll}} AS stock_all, {{stock_measure StockAvailable}} AS stock_available,
        {{stock_measure StockReserved}} AS stock_reserved, {{stock_measure StockInTransit}} AS stock_in_transit,
        {{stock_measure StockBlocked}} AS stock_blocked, {{stock_measure StockQuarantaine}} AS stock_quarantaine,
        {{stock_measure StockPicking}} AS stock_picking, {{stock_measure StockOpen}} AS stock_open,
        {{stock_measure StockInWarehouse}} AS stock_in_warehouse,
        {{stock_measure StockInboundForecasted}} AS stock_inbound_forecasted,
        {{stock_measure StockInboundHistory}} AS stock_inbound_history,
        {{stock_measure StockWholeSaler}} AS stock_whole_saler
    FROM {{responses product_stock}}
)
WHERE sku IS NOT NULL AND COLUMNS('^stock_') IS NOT NULL
