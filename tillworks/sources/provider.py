"""Parse the fulfilment provider's JSON responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.encodings import parse_json_object
from tillworks.operators.projection import with_column_evaluated_once

# Maps the provider's twelve stock measures to column names.
STOCK_MEASURES = {
    "StockAll": "stock_all",
    "StockAvailable": "stock_available",
    "StockReserved": "stock_reserved",
    "StockInTransit": "stock_in_transit",
    "StockBlocked": "stock_blocked",
    "StockQuarantaine": "stock_quarantaine",
    "StockPicking": "stock_picking",
    "StockOpen": "stock_open",
    "StockInWarehouse": "stock_in_warehouse",
    "StockInboundForecasted": "stock_inbound_forecasted",
    "StockInboundHistory": "stock_inbound_history",
    "StockWholeSaler": "stock_whole_saler",
}

_RESPONSE_SCHEMAS = {
    "product_stock": f"""Sku string, Description string, ProductId string,
        Stock struct<{", ".join(f"{measure} string" for measure in STOCK_MEASURES)}>""",
    "stock_list": """sku string, product_sku string, product_name string, name string, product_id string,
        stock_quantity string, quantity string, reserved_quantity string, reserved string,
        available_quantity string, available string, location_code string, location string,
        location_name string, warehouse_code string, warehouse string""",
    "order_batches": "BatchLines array<struct<Sku string, BatchContent struct<Title string>>>",
}


def parse_responses(responses: DataFrame, resource: str) -> DataFrame:
    """Parse one resource's response bodies into the `answer` struct, which is null unless the body is a JSON object."""
    resource_responses = responses.filter(F.col("resource") == resource)
    return with_column_evaluated_once(
        resource_responses,
        "answer",
        parse_json_object("body", _RESPONSE_SCHEMAS[resource]),
    ).drop("body")


def latest_response_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]
