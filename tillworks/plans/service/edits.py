"""Resolve staff subscription edit requests into updates to send to the shop.

Conflicting requests are resolved by last-write-wins, in arrival order.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import (
    first_where,
    keys_where_true,
    select_struct_fields,
    with_positions,
)
from tillworks.functions.nulls import non_empty, null_if_zero, fill_null, empty_if_null
from tillworks.functions.numbers import MONEY_TYPE, parse_amount_or_zero, unit_price
from tillworks.functions.times import parse_date_and_time, time
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import first_per_key
from tillworks.operators.rejects import build_reject_reasons
from tillworks.sinks.outbox import build_outbox_rows, outbox_table
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table
from tillworks.sources.landing import Landing

REQUIRED_ADDRESS_FIELDS = (
    "first_name",
    "last_name",
    "address_1",
    "city",
    "postcode",
    "country",
)
DEFAULT_SHIPPING_ID = "flat_rate"
DEFAULT_SHIPPING_TITLE = "Verzendkosten"

_ADDRESS_FIELDS = (
    "first_name",
    "last_name",
    "company",
    "address_1",
    "address_2",
    "city",
    "postcode",
    "country",
    "state",
)

SUBSCRIPTION_OUTBOX = outbox_table("subscription")
SCHEDULE_EDITS = Table(
    "schedule_edits",
    """subscription_id bigint, last_request_id bigint, requests bigint, status string, billing_interval bigint,
    billing_period string, next_payment_date timestamp_ntz, end_date timestamp_ntz, previous_status string,
    previous_billing_interval bigint, previous_billing_period string,
    patch struct<status string, billing_interval bigint, billing_period string, next_payment_date timestamp_ntz,
        end_date timestamp_ntz>""",
)
ADDRESS_EDITS = Table(
    "address_edits",
    f"""request_id bigint, side string, subscription_id bigint, outcome string, missing_fields array<string>,
    {", ".join(f"{field} string" for field in _ADDRESS_FIELDS)}, email string, phone string""",
)
PRODUCT_EDITS = Table(
    "product_edits",
    """subscription_id bigint, request_id bigint,
    lines array<struct<action string, line_no int, line_id bigint, product_id bigint, quantity bigint,
        total decimal(18,2)>>,
    shipping struct<origin string, line_id bigint, method_id string, method_title string, total decimal(18,2)>""",
)


def schedule_edits(requests: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each edited subscription's new and previous schedule, with a `patch` of the requested values."""

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.col("request_id")))

    interval = null_if_zero("billing_interval")
    patch = F.struct(
        last_non_null(non_empty("status")).alias("status"),
        last_non_null(interval).alias("billing_interval"),
        last_non_null(
            F.when(interval.isNotNull(), fill_null(non_empty("billing_period"), "week"))
        ).alias("billing_period"),
        last_non_null(
            parse_date_and_time("next_payment_date", "next_payment_time")
        ).alias("next_payment_date"),
        last_non_null(parse_date_and_time("expiry_date", "expiry_time")).alias(
            "end_date"
        ),
    )
    patches = requests.groupBy("subscription_id").agg(
        F.max("request_id").alias("last_request_id"),
        F.count("*").alias("requests"),
        patch.alias("patch"),
    )
    non_date_fields = ("status", "billing_interval", "billing_period")
    return patches.join(
        subscriptions, F.col("subscription_id") == F.col("id"), "left"
    ).select(
        *patches.columns,
        *(F.coalesce(f"patch.{name}", name).alias(name) for name in non_date_fields),
        *(
            F.coalesce(f"patch.{name}", time(f"{name}_gmt")).alias(name)
            for name in ("next_payment_date", "end_date")
        ),
        *(F.col(name).alias(f"previous_{name}") for name in non_date_fields),
        build_reject_reasons({"unknown_subscription": F.isnull("id")}),
    )


def _requested_address(address_type: str) -> Column:
    """Return the requested billing or shipping address with its `missing_fields`, or null if the request omits it."""
    is_billing = address_type == "billing"
    required_fields = REQUIRED_ADDRESS_FIELDS + (("email",) if is_billing else ())
    missing_fields = keys_where_true(
        {
            field: non_empty(f"{address_type}.{field}").isNull()
            for field in required_fields
        }
    )
    values = {field: F.col(f"{address_type}.{field}") for field in _ADDRESS_FIELDS}
    address = F.struct(
        F.lit(address_type).alias("side"),
        missing_fields.alias("missing_fields"),
        *(
            (value if field in required_fields else fill_null(value, "")).alias(field)
            for field, value in values.items()
        ),
        *(
            F.when(F.lit(is_billing), F.col(f"billing.{field}")).alias(field)
            for field in ("email", "phone")
        ),
    )
    return F.when(F.col(address_type).isNotNull(), address)


def address_edits(requests: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per requested billing or shipping address, with its `outcome`."""
    address_array = F.array_compact(
        F.array(_requested_address("billing"), _requested_address("shipping"))
    )
    addresses = requests.select(
        "request_id", "subscription_id", F.inline(address_array)
    )
    is_complete = F.size("missing_fields") == 0
    latest_valid_requests = (
        addresses.filter(is_complete)
        .groupBy("subscription_id", "side")
        .agg(F.max("request_id").alias("winner"))
        .join(
            subscriptions.selectExpr("id AS subscription_id").distinct(),
            "subscription_id",
            "left_semi",
        )
    )
    outcome = (
        F.when(~is_complete, "invalid")
        .when(F.isnull("winner"), "unknown_subscription")
        .when(F.col("request_id") == F.col("winner"), "applied")
        .otherwise("superseded")
    )
    joined = lookup(
        addresses,
        latest_valid_requests,
        ["subscription_id", "side"],
        spread_by="request_id",
    )
    return joined.withColumn("outcome", outcome).drop("winner")


def _line_updates() -> Column:
    """Build an update or removal for each line in `existing`, and an addition for each new product in `wanted`."""

    def build_line_edit(
        action: Column, line: Column, line_id: Column, requested_item: Column
    ) -> Column:
        quantity = fill_null(requested_item["quantity"], 0)
        return F.struct(
            action.alias("action"),
            line["position"].alias("line_no"),
            line_id.alias("line_id"),
            line["item"]["product_id"].alias("product_id"),
            quantity.alias("quantity"),
            (fill_null(unit_price(requested_item["price"]), 0) * quantity)
            .try_cast(MONEY_TYPE)
            .alias("total"),
        )

    def resolve_existing_line(line: Column) -> Column:
        requested_item = first_where(
            "wanted", lambda entry: entry["product_id"] == line["item"]["product_id"]
        )
        return build_line_edit(
            F.when(requested_item.isNull(), "remove").otherwise("update"),
            line,
            line["item"]["id"],
            requested_item,
        )

    def is_new_product(entry: Column) -> Column:
        product_id = entry["item"]["product_id"]
        is_first_occurrence = (
            F.array_position("wanted.product_id", product_id) == entry["position"]
        )
        return is_first_occurrence & (
            F.array_position(empty_if_null("existing.product_id"), product_id) == 0
        )

    additions = F.filter(with_positions("wanted"), is_new_product)
    return F.concat(
        F.transform(with_positions("existing"), resolve_existing_line),
        F.transform(
            additions,
            lambda entry: build_line_edit(
                F.lit("add"), entry, F.lit(None).cast("bigint"), entry["item"]
            ),
        ),
    )


def _resolve_shipping_line() -> Column:
    """Return the first requested shipping line, falling back to the first existing one, then to free shipping."""
    requested = F.get("requested_shipping", 0)
    existing = F.get("existing_shipping", 0)
    origin = (
        F.when(F.size("requested_shipping") > 0, "requested")
        .when(F.size("existing_shipping") > 0, "existing")
        .otherwise("default")
    )

    def resolve_field(field: str, default: str) -> Column:
        return F.when(origin == "existing", existing[field]).otherwise(
            fill_null(requested[field], default)
        )

    return F.struct(
        origin.alias("origin"),
        null_if_zero(existing["id"]).alias("line_id"),
        resolve_field("method_id", DEFAULT_SHIPPING_ID).alias("method_id"),
        resolve_field("method_title", DEFAULT_SHIPPING_TITLE).alias("method_title"),
        parse_amount_or_zero(resolve_field("total", "0")).alias("total"),
    )


def product_edits(requests: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build the `lines` and single `shipping` line that update each subscription to its latest requested products.

    A request without products would empty the subscription, so it is rejected instead.
    """
    has_products = F.size(empty_if_null("products")) > 0
    latest_requests = first_per_key(
        requests.filter(has_products), ["subscription_id"], [F.desc("request_id")]
    ).select(
        "subscription_id",
        "request_id",
        F.col("products").alias("wanted"),
        F.col("shipping_lines").alias("requested_shipping"),
    )
    existing_lines = subscriptions.select(
        "id",
        select_struct_fields("line_items", "id", "product_id").alias("existing"),
        F.col("shipping_lines").alias("existing_shipping"),
    )
    edits = latest_requests.join(
        existing_lines, F.col("subscription_id") == F.col("id"), "left"
    ).select(
        "subscription_id",
        "request_id",
        _line_updates().alias("lines"),
        _resolve_shipping_line().alias("shipping"),
        build_reject_reasons({"unknown_subscription": F.isnull("id")}),
    )
    empty_requests = requests.filter(~has_products).select(
        "subscription_id",
        "request_id",
        build_reject_reasons({"no_products": F.lit(True)}),
    )
    return edits.unionByName(empty_requests, allowMissingColumns=True)


def load_requests_and_subscriptions(
    landing: Landing, kind: str, since: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load requests of the given kind and only the subscriptions they reference."""
    requests = landing.requests(kind, since)
    return requests, landing.current_among(
        "subscription_docs", requests.select("subscription_id")
    )


def _enqueue_updates(
    run: Run, edits: DataFrame, payload: Column, request_id_column: str
) -> None:
    resource = F.format_string("subscriptions/%d", "subscription_id")
    run.append_new(
        SUBSCRIPTION_OUTBOX,
        build_outbox_rows(
            run, edits, "PUT", resource, payload, cause=[request_id_column]
        ),
    )


def apply_schedule_edits(
    run: Run, landing: Landing, since: datetime | None = None
) -> DataFrame:
    """Queue one update per subscription with a requested status, interval or date change."""
    resolved_edits = schedule_edits(
        *load_requests_and_subscriptions(landing, "edit_schedule", since)
    )
    edits = run.replace(SCHEDULE_EDITS, resolved_edits).written.rows()
    _enqueue_updates(
        run, edits.filter(F.to_json("patch") != "{}"), F.col("patch"), "last_request_id"
    )
    return edits


def apply_address_edits(
    run: Run, landing: Landing, since: datetime | None = None
) -> DataFrame:
    """Queue the latest complete billing and shipping address requested for each subscription."""
    resolved_edits = address_edits(
        *load_requests_and_subscriptions(landing, "edit_address", since)
    )
    edits = run.replace(ADDRESS_EDITS, resolved_edits).written.rows()
    payload = F.create_map("side", F.struct(*_ADDRESS_FIELDS, "email", "phone"))
    _enqueue_updates(
        run, edits.filter(F.col("outcome") == "applied"), payload, "request_id"
    )
    return edits


def apply_product_edits(
    run: Run, landing: Landing, since: datetime | None = None
) -> DataFrame:
    """Queue one update per subscription, with all its product lines and its shipping line."""

    def build_line_item(line: Column) -> Column:
        total = line["total"].cast("string")
        return F.struct(
            line["line_id"].alias("id"),
            line["product_id"].alias("product_id"),
            line["quantity"].alias("quantity"),
            total.alias("subtotal"),
            total.alias("total"),
        )

    resolved_edits = product_edits(
        *load_requests_and_subscriptions(landing, "edit_products", since)
    )
    edits = run.replace(PRODUCT_EDITS, resolved_edits).written.rows()
    shipping_line = F.struct(
        F.col("shipping.line_id").alias("id"),
        "shipping.method_id",
        "shipping.method_title",
        F.col("shipping.total").cast("string").alias("total"),
    )
    payload = F.struct(
        F.transform("lines", build_line_item).alias("line_items"),
        F.array(shipping_line).alias("shipping_lines"),
    )
    _enqueue_updates(run, edits, payload, "request_id")
    return edits


def apply_edits(run: Run, landing: Landing, since: datetime | None = None) -> None:
    """Queue all requested schedule, address and product edits, optionally filtered by the `since` timestamp."""
    jobs = (apply_schedule_edits, apply_address_edits, apply_product_edits)
    run.together(*(partial(job, run, landing, since) for job in jobs))
