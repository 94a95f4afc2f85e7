"""Query wrappers for the streaming jobs: each processes all available landing data and returns the job's output."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.defaults import PULL_START
from tillworks.functions.lists import select_struct_fields
from tillworks.functions.times import timestamp_literal
from tillworks.plans.crm import snapshot
from tillworks.plans.deliveries import audit
from tillworks.plans.monitoring import alerts, reports
from tillworks.sinks.tables import Table
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing
from tillworks.streaming import crm_handlers, monitors, orders, shop_handlers
from tillworks.streaming.router import (
    DEAD_LETTERS,
    WEBHOOK_LOG,
    Handler,
    Route,
    matches_routes,
    start_processor,
)
from tillworks.streaming.routes import ROUTES

_ROUTES_WITHOUT_HANDLERS = [
    replace(route, handlers=(), needs_contact=False) for route in ROUTES
]
_CRM_ROUTES = [route for route in ROUTES if route.needs_contact]


def _run_stream_to_completion(
    stream: DataFrame,
    start: Callable[[Warehouse, DataFrame], StreamingQuery],
    result: Table,
) -> DataFrame:
    warehouse = Warehouse.scratch(stream.sparkSession)
    start(warehouse, stream).awaitTermination()
    return warehouse.read(result)


def _process_deliveries(
    landing: Landing, deliveries: DataFrame, routes: Sequence[Route], result: Table
) -> DataFrame:
    return _run_stream_to_completion(
        deliveries,
        lambda warehouse, stream: start_processor(warehouse, landing, stream, routes),
        result,
    )


def _process_all_deliveries(
    spark: SparkSession, data_dir: str, routes: Sequence[Route], result: Table
) -> DataFrame:
    landing = Landing(spark, data_dir)
    return _process_deliveries(
        landing, landing.stream("webhook_deliveries"), routes, result
    )


def _process_with_handler(
    spark: SparkSession, data_dir: str, handler: Handler, result: Table
) -> DataFrame:
    """Run the event processor with a single handler on the deliveries that match its routes."""
    landing = Landing(spark, data_dir)
    routes = [
        replace(route, handlers=(handler,))
        for route in ROUTES
        if handler in route.handlers
    ]
    return _process_deliveries(
        landing,
        landing.stream("webhook_deliveries").filter(matches_routes(*routes)),
        routes,
        result,
    )


def webhook_router_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's outcome in the event processor, with all eight routes enabled."""
    return _process_all_deliveries(spark, data_dir, ROUTES, WEBHOOK_LOG).select(
        "delivery_id", "route", "outcome", "contact_id"
    )


def webhook_handler_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's handler result and whether it was logged as a success."""
    log = _process_all_deliveries(spark, data_dir, ROUTES, WEBHOOK_LOG)
    return log.select(
        "delivery_id", "route", "received_at", "outcome", "handler_result", "status"
    )


def webhook_audit_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery with the customer, order or subscription, and products it refers to."""
    log = _process_all_deliveries(
        spark, data_dir, _ROUTES_WITHOUT_HANDLERS, WEBHOOK_LOG
    )
    return log.select(
        "delivery_id",
        "route",
        "received_at",
        *StructType.fromDDL(audit.SUBJECT_SCHEMA).names,
    )


def webhook_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full dead-lettered deliveries, with the reason each was not dispatched to a handler."""
    return _process_all_deliveries(
        spark, data_dir, _ROUTES_WITHOUT_HANDLERS, DEAD_LETTERS
    )


def crm_product_fields_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts' purchased-unit counters that the deliveries created or updated."""
    totals = _process_with_handler(
        spark, data_dir, crm_handlers.count_products, crm_handlers.PRODUCT_FIELDS
    )
    return crm_handlers.filter_changed_fields(totals).drop("entry_id", "lines")


def crm_last_ordered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product families in each contact's latest order."""
    latest_orders = _process_with_handler(
        spark, data_dir, crm_handlers.note_last_order, crm_handlers.LAST_ORDERED
    )
    return latest_orders.drop("received_at", "entry_id")


def crm_product_tags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags assigned to contacts based on the product categories in their orders."""
    return _process_with_handler(
        spark, data_dir, crm_handlers.tag_products, crm_handlers.PRODUCT_TAGS
    )


def subscription_counter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's active subscription count after processing all events."""
    return _process_with_handler(
        spark, data_dir, crm_handlers.count_subscriptions, crm_handlers.COUNTERS
    ).drop("entry_id")


def subscription_tag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that were assigned the subscriber tag."""
    return _process_with_handler(
        spark, data_dir, crm_handlers.tag_subscribers, crm_handlers.SUBSCRIBER_TAGS
    )


def crm_calls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API calls that sync the CRM's fields and tags with all deliveries."""
    landing = Landing(spark, data_dir)
    deliveries = landing.stream("webhook_deliveries").filter(
        matches_routes(*_CRM_ROUTES)
    )
    return snapshot.get_latest_calls(
        _process_deliveries(landing, deliveries, _CRM_ROUTES, snapshot.CRM_OUTBOX)
    )


def refresh_crm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM contacts after all deliveries, pausing the stream at the latest pull to refresh the snapshot."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inbox = Landing(spark, (warehouse.root / "inbox").path)
    deliveries = landing.read("webhook_deliveries").filter(matches_routes(*_CRM_ROUTES))
    is_before_pull = F.col("received_at") < timestamp_literal(PULL_START)
    for time_filter in (is_before_pull, ~is_before_pull):
        deliveries.filter(time_filter).write.parquet(
            f"{inbox.folder}/webhook_deliveries.parquet", mode="append"
        )
        start_processor(
            warehouse, landing, inbox.stream("webhook_deliveries"), _CRM_ROUTES
        ).awaitTermination()
        warehouse.execute(snapshot.refresh_contacts, landing)
    return warehouse.read(snapshot.CONTACTS).withColumn(
        "field_values", select_struct_fields("field_values", "field", "value")
    )


def gift_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gift order for each contact event, or the reason none was created."""
    return _process_with_handler(
        spark, data_dir, shop_handlers.order_gifts, shop_handlers.GIFT_ORDERS
    )


def payment_date_shift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether and how each delivery rescheduled a subscription's next payment."""
    return _process_with_handler(
        spark, data_dir, shop_handlers.shift_payments, shop_handlers.PAYMENT_SHIFTS
    ).drop("received_at")


def audience_hash_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed billing details of new customers, as queued for the ad platform."""
    return _process_with_handler(
        spark, data_dir, shop_handlers.extend_audience, shop_handlers.AUDIENCE
    )


def monitor_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts from the webhook, host and application checks."""
    raised_alerts = _run_stream_to_completion(
        Landing(spark, data_dir).stream("monitor_runs"),
        monitors.raise_alerts,
        alerts.ALERTS,
    )
    return raised_alerts.select(*alerts.SUMMARY_COLUMNS)


def webhook_daily_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of checks, status changes, reactivations and errors per webhook for each day ending at 09:00."""
    runs = Landing(spark, data_dir).stream("monitor_runs")
    return _run_stream_to_completion(
        runs, monitors.count_webhook_checks, monitors.WEBHOOK_DAILY_STATS
    )


def system_daily_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live mean CPU, memory and response time, and critical sample count, for each day ending at 09:00."""
    runs = Landing(spark, data_dir).stream("monitor_runs")
    daily_stats = _run_stream_to_completion(
        runs, monitors.average_system_samples, monitors.SYSTEM_DAILY_STATS
    )
    return daily_stats.select("window_start", *reports.SYSTEM_STATS)


def wide_order_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the wide orders table after merging all landed documents into it."""
    merged = _run_stream_to_completion(
        Landing(spark, data_dir).stream("order_docs"),
        orders.merge_orders,
        orders.STREAMED_ORDERS,
    )
    order_columns = [
        "status",
        "billing_email",
        "total",
        "date_created",
        "date_modified",
    ]
    return merged.select(
        "order_id",
        "fetch_id",
        "fetches",
        *order_columns,
        "lineitems_product_id",
        "lineitems_quantity",
    )
