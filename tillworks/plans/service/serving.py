"""Serving tables for customer service: subscriptions, orders, products and margins."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import labels
from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import MONEY_TYPE, parse_amount_or_zero, percentage
from tillworks.functions.times import timestamp_literal
from tillworks.operators.ranking import first_per_key, get_latest_rows
from tillworks.plans.pulls import read_latest_documents
from tillworks.plans.wide.tables import WIDE_ORDERS, WIDE_SUBSCRIPTIONS
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table, partition_by_id_range
from tillworks.sources.landing import Landing

ROW_LIMIT = 100_000
ORDER_LINES_SCHEMA = "array<struct<name:string,quantity:bigint>>"

_BILLING_COLUMNS = [
    f"billing_{field}"
    for field in (
        "first_name",
        "last_name",
        "email",
        "address_1",
        "address_2",
        "postcode",
        "city",
        "country",
    )
]
_COMMON_DDL = f"""id bigint, status string, status_display string, customer_id bigint,
    {", ".join(f"{column} string" for column in _BILLING_COLUMNS)}"""
_PAYMENT_DDL = "total decimal(18,2), payment_method string, payment_method_title string"

SERVING_SUBSCRIPTIONS = Table(
    "serving_subscriptions",
    f"""{_COMMON_DDL}, date_created timestamp_ntz, date_modified timestamp_ntz, {_PAYMENT_DDL}, billing_period string,
    billing_interval bigint, frequency string, start_date timestamp_ntz, next_payment_date timestamp_ntz,
    end_date timestamp_ntz""",
    key=("id",),
)
SERVING_ORDERS = Table(
    "serving_orders",
    f"""{_COMMON_DDL}, created_date timestamp_ntz, completed_date timestamp_ntz, date_modified timestamp_ntz,
    {_PAYMENT_DDL}, line_items string""",
    key=("id",),
    partition_by=partition_by_id_range("id"),
)
SERVING_PRODUCTS = Table(
    "serving_products",
    """id bigint, name string, sku string, price decimal(18,2), regular_price decimal(18,2),
    sale_price decimal(18,2), status string, last_updated timestamp_ntz""",
    key=("id",),
)
ORDER_MARGINS = Table(
    "order_margins",
    """order_id bigint, cost decimal(18,2), revenue decimal(18,2), margin decimal(18,2),
    margin_percentage decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz""",
    key=("order_id",),
)


def build_serving_subscriptions(wide_df: DataFrame) -> DataFrame:
    """Map wide subscriptions to the serving schema with display labels. `total` is null for paused subscriptions."""
    return wide_df.withColumns(
        {
            "id": F.col("subscription_id"),
            "status_display": labels.status_label(
                "status", labels.SUBSCRIPTION_SERVING_LABELS
            ),
            "total": F.when(~F.col("status").eqNullSafe("paused"), F.col("total")),
            "frequency": labels.frequency_label(
                F.col("billing_interval"), "billing_period"
            ),
        }
    ).select(SERVING_SUBSCRIPTIONS.schema.names)


def build_serving_orders(wide_df: DataFrame) -> DataFrame:
    """Map wide orders to the serving schema with a status label and line items serialized as JSON.

    `completed_date` is only set for completed orders.
    """
    return wide_df.withColumns(
        {
            "id": F.col("order_id"),
            "status_display": labels.status_label(
                "status", labels.ORDER_SERVING_LABELS
            ),
            "created_date": F.col("date_created"),
            "completed_date": F.when(
                F.col("status") == "completed", F.col("date_completed")
            ),
            "line_items": F.to_json(
                F.arrays_zip("lineitems_product_name", "lineitems_quantity").cast(
                    ORDER_LINES_SCHEMA
                )
            ),
        }
    ).select(SERVING_ORDERS.schema.names)


def compute_order_margins(costs: DataFrame) -> DataFrame:
    """Compute each order's margin from its latest cost and revenue record."""
    latest_first = [
        F.desc_nulls_last(column)
        for column in ("updated_at", "revenue", "cost", "created_at")
    ]
    margin = F.col("revenue") - F.col("cost")
    return first_per_key(
        costs.filter(F.col("order_id").isNotNull()), ["order_id"], latest_first
    ).withColumns(
        {
            "margin": margin.try_cast(MONEY_TYPE),
            "margin_percentage": percentage(margin, F.col("revenue")),
        }
    )


def sync_subscriptions(run: Run, limit: int | None = ROW_LIMIT) -> Change:
    """Publish the latest `limit` wide subscriptions, or all if None. An empty source leaves the target unchanged."""
    df = build_serving_subscriptions(run.read(WIDE_SUBSCRIPTIONS))
    df = df if limit is None else get_latest_rows(df, "date_created", "id", limit)
    return run.replace(SERVING_SUBSCRIPTIONS, df, keep_if_empty=True)


def sync_orders(run: Run, limit: int | None = ROW_LIMIT) -> Change:
    """Publish the latest `limit` wide orders, or all if None. An empty source leaves the target unchanged."""
    df = build_serving_orders(run.read(WIDE_ORDERS))
    df = df if limit is None else get_latest_rows(df, "created_date", "id", limit)
    return run.replace(SERVING_ORDERS, df, keep_if_empty=True)


def sync_serving_copy(run: Run, limit: int | None = ROW_LIMIT) -> None:
    """Publish subscriptions and orders in the same run, so that staff never see one updated without the other."""
    run.together(
        lambda: sync_subscriptions(run, limit), lambda: sync_orders(run, limit)
    )


def sync_products(run: Run, pull: Landing, as_of: datetime) -> Change:
    """Upsert the pull's products, setting `last_updated` to the run timestamp `as_of`."""
    products = read_latest_documents(run, pull, "product_docs").select(
        "id",
        "name",
        *(fill_null(column, "").alias(column) for column in ("sku", "status")),
        *(
            parse_amount_or_zero(column).alias(column)
            for column in ("price", "regular_price", "sale_price")
        ),
        timestamp_literal(as_of).alias("last_updated"),
    )
    return run.merge(SERVING_PRODUCTS, products)


def import_margins(run: Run, landing: Landing) -> Change:
    """Overwrite the margins table from the landed order costs, even if the source is empty."""
    return run.replace(
        ORDER_MARGINS, compute_order_margins(landing.read("order_costs"))
    )
