"""Forward orders to the fulfilment provider in response to staff requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.addresses import address_columns, split_street
from tillworks.functions.lists import transform_or_empty, select_struct_fields
from tillworks.functions.nulls import non_empty, fill_null
from tillworks.functions.times import exact_day
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import first_per_key
from tillworks.plans.service.serving import SERVING_ORDERS
from tillworks.sinks.outbox import build_outbox_rows, outbox_table
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table
from tillworks.sources.landing import Landing

FORWARDABLE_STATUSES = ("pending", "on-hold")
SHIPPING_HOUR = "T22:00:00.000Z"
HELD_STATUS = "blocked"

# Shop metadata keys that store the provider's id, status and shipment date for a forwarded order.
PROVIDER_ID_KEY = "_monta_order_id"
PROVIDER_STATUS_KEY = "_monta_order_status"
PROVIDER_DATE_KEY = "_monta_shipment_date"

_SHIPPING_FIELDS = (
    "first_name",
    "last_name",
    "address_1",
    "address_2",
    "postcode",
    "city",
    "country",
    "company",
)
_SHIPPING_DDL = ", ".join(f"shipping_{field} string" for field in _SHIPPING_FIELDS)
_ADDRESS_SCHEMA = """struct<FirstName string, LastName string, Street string, HouseNumber string,
    HouseNumberAddition string, PostalCode string, City string, CountryCode string>"""

FULFILMENT_OUTBOX = outbox_table("fulfilment")
ORDER_OUTBOX = outbox_table("order")
SHIPMENTS = Table(
    "shipments",
    f"""order_id bigint, request_id bigint, requested_at timestamp_ntz, ship_date date, planned_shipment string,
    b2b boolean, delivery {_ADDRESS_SCHEMA}, invoice {_ADDRESS_SCHEMA},
    lines array<struct<Sku string, OrderedQuantity bigint, Description string>>, {_SHIPPING_DDL}""",
    key=("order_id",),
)
TRACKED_ORDERS = SERVING_ORDERS.with_columns(
    f"""{_SHIPPING_DDL}, fulfilment_order_id string, fulfilment_status string,
    fulfilment_created_at timestamp_ntz, fulfilment_ship_date date"""
)


def _with_ship_date(requests: DataFrame) -> DataFrame:
    """Derive `ship_date`, defaulting to the request date if none is given. Unparseable dates become null."""
    shipment_date = F.col("shipment_date")
    ship_date = F.when(shipment_date.isNull(), F.to_date("requested_at")).otherwise(
        exact_day(shipment_date)
    )
    return requests.select(
        "request_id", "requested_at", "order_id", ship_date.alias("ship_date")
    )


def _is_ship_date_past() -> Column:
    return F.col("ship_date") < F.to_date("requested_at")


def _get_first_timely_requests(requests: DataFrame) -> DataFrame:
    return first_per_key(
        _with_ship_date(requests).filter(~_is_ship_date_past()),
        ["order_id"],
        ["request_id"],
    )


def _has_provider_id() -> Column:
    has_provider_id = F.exists(
        "meta_data",
        lambda entry: (entry["key"] == PROVIDER_ID_KEY) & (entry["value"] != ""),
    )
    return fill_null(has_provider_id, False)


def _has_forwardable_status() -> Column:
    return F.col("status").isin(*FORWARDABLE_STATUSES)


def check_eligibility(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each request's `outcome`: the first reason its order cannot be forwarded, or 'eligible'."""
    order_states = orders.select(
        F.col("id").alias("order_id"),
        fill_null(_has_forwardable_status(), False).alias("waiting"),
        _has_provider_id().alias("forwarded"),
    ).join(
        _get_first_timely_requests(requests).selectExpr(
            "order_id", "request_id AS first_request_id"
        ),
        "order_id",
    )
    outcome = (
        F.when(F.isnull("ship_date"), "bad_date")
        .when(_is_ship_date_past(), "past_date")
        .when(F.isnull("waiting"), "unknown_order")
        .when(~F.col("waiting"), "wrong_status")
        .when(
            F.col("forwarded") | (F.col("request_id") > F.col("first_request_id")),
            "already_forwarded",
        )
        .otherwise("eligible")
    )
    requests_with_state = lookup(
        _with_ship_date(requests), order_states, ["order_id"], spread_by="request_id"
    )
    return requests_with_state.select(
        "request_id", "order_id", "ship_date", outcome.alias("outcome")
    )


def _build_provider_address(address_type: str) -> Column:
    name_fields = (f"{address_type}.first_name", f"{address_type}.last_name")
    location_fields = (
        f"{address_type}.postcode",
        f"{address_type}.city",
        f"{address_type}.country",
    )
    return F.struct(*name_fields, f"{address_type}_street.*", *location_fields).cast(
        _ADDRESS_SCHEMA
    )


def build_shipments(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one shipment per eligible order, with billing and shipping addresses in the provider's format."""
    forwardable_orders = orders.filter(_has_forwardable_status() & ~_has_provider_id())
    eligible_orders = _get_first_timely_requests(requests).join(
        forwardable_orders, F.col("order_id") == F.col("id")
    )
    lines = transform_or_empty(
        select_struct_fields("line_items", "sku", "quantity", "name"),
        lambda line: F.struct(
            fill_null(line["sku"], "").alias("Sku"),
            line["quantity"].alias("OrderedQuantity"),
            line["name"].alias("Description"),
        ),
    )
    return eligible_orders.withColumns(
        {
            f"{address_type}_street": split_street(F.col(address_type))
            for address_type in ("billing", "shipping")
        }
    ).select(
        "order_id",
        "request_id",
        "requested_at",
        "ship_date",
        F.concat(F.col("ship_date").cast("string"), F.lit(SHIPPING_HOUR)).alias(
            "planned_shipment"
        ),
        non_empty("billing.company").isNotNull().alias("b2b"),
        _build_provider_address("shipping").alias("delivery"),
        _build_provider_address("billing").alias("invoice"),
        lines.alias("lines"),
        *address_columns("shipping", _SHIPPING_FIELDS),
    )


def _build_provider_order(origin: str) -> Column:
    order_id = F.col("order_id").cast("string")
    consumer_details = F.struct(
        F.col("delivery").alias("DeliveryAddress"),
        F.col("invoice").alias("InvoiceAddress"),
        F.col("b2b").alias("B2B"),
        F.lit("NL").alias("CommunicationLanguageCode"),
    )
    return F.struct(
        *(
            order_id.alias(name)
            for name in ("InternalWebshopOrderId", "WebshopOrderId", "Reference")
        ),
        F.lit(origin).alias("Origin"),
        consumer_details.alias("ConsumerDetails"),
        F.col("planned_shipment").alias("PlannedShipmentDate"),
        F.lit(True).alias("ShipOnPlannedShipmentDate"),
        F.lit(False).alias("Blocked"),
        F.col("lines").alias("Lines"),
    )


def _build_shop_metadata() -> Column:
    """Build the metadata payload that marks an order as forwarded in the shop."""
    values = {
        PROVIDER_ID_KEY: F.col("order_id"),
        PROVIDER_STATUS_KEY: F.lit(HELD_STATUS),
        PROVIDER_DATE_KEY: F.col("ship_date"),
    }
    entries = (
        F.struct(F.lit(key).alias("key"), value.cast("string").alias("value"))
        for key, value in values.items()
    )
    return F.struct(F.array(*entries).alias("meta_data"))


def forward_orders(run: Run, landing: Landing, origin: str = "webshop") -> Change:
    """Queue a shipment and a shop metadata update for each eligible order not forwarded by an earlier run.

    `origin` identifies the shop in the provider's system.
    """
    forwardable_orders = landing.current_where("order_docs", _has_forwardable_status())
    write_result = run.append_new(
        SHIPMENTS,
        build_shipments(landing.requests("forward_order"), forwardable_orders),
    )
    new_shipments = write_result.written.rows()
    shop_resource = F.format_string("orders/%d", "order_id")
    run.together(
        lambda: run.append(
            FULFILMENT_OUTBOX,
            build_outbox_rows(
                run,
                new_shipments,
                "POST",
                "order",
                _build_provider_order(origin),
                ["order_id"],
            ),
        ),
        lambda: run.append(
            ORDER_OUTBOX,
            build_outbox_rows(
                run,
                new_shipments,
                "PUT",
                shop_resource,
                _build_shop_metadata(),
                ["order_id"],
            ),
        ),
    )
    return write_result


def mark_forwarded(run: Run) -> Change:
    """Add tracking and shipping columns to the serving orders table and populate them for new shipments.

    The provider keeps a forwarded order in 'blocked' status until its ship date.
    """
    tracking = run.read(SHIPMENTS).select(
        F.col("order_id").alias("id"),
        *(f"shipping_{field}" for field in _SHIPPING_FIELDS),
        F.col("order_id").cast("string").alias("fulfilment_order_id"),
        F.lit(HELD_STATUS).alias("fulfilment_status"),
        F.col("requested_at").alias("fulfilment_created_at"),
        F.col("ship_date").alias("fulfilment_ship_date"),
    )
    untracked_orders = run.read_matching(TRACKED_ORDERS, tracking.select("id")).filter(
        F.isnull("fulfilment_order_id")
    )
    return run.merge(
        TRACKED_ORDERS,
        untracked_orders.select(SERVING_ORDERS.schema.names).join(tracking, "id"),
    )
