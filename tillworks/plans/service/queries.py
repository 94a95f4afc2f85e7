"""Query entry points that run the customer service jobs and screens against a landing directory.

Screen queries process all landed requests in one batch, unless specific search terms or ids are passed.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF, PULL_START
from tillworks.functions.text import email_key
from tillworks.operators.projection import create_df_from_values
from tillworks.operators.rejects import is_accepted
from tillworks.operators.staging import stage
from tillworks.plans.service import (
    customers,
    desk,
    edits,
    fulfilment,
    replica,
    screens,
    search,
    serving,
)
from tillworks.plans.wide.merges import backfill_subscriptions, correct_orders
from tillworks.plans.wide.tables import build_wide_orders
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing

_RECENT_LIMIT = 5


def sync_serving_subscriptions(
    spark: SparkSession, data_dir: str, limit: int = serving.ROW_LIMIT
) -> DataFrame:
    """Publish the latest wide-table subscriptions with Dutch labels and return the written rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(backfill_subscriptions, Landing(spark, data_dir))
    return warehouse.execute(serving.sync_subscriptions, limit).written.rows()


def sync_serving_orders(
    spark: SparkSession, data_dir: str, limit: int = serving.ROW_LIMIT
) -> DataFrame:
    """Publish the latest wide-table orders with Dutch labels and return them with the line item JSON parsed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(correct_orders, Landing(spark, data_dir))
    published = warehouse.execute(serving.sync_orders, limit).written.rows()
    return published.withColumn(
        "line_items", F.from_json("line_items", serving.ORDER_LINES_SCHEMA)
    )


def sync_serving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the earlier pulls, then the latest, and return the serving products with their last write timestamps."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(serving.sync_products, landing.before(PULL_START), PULL_START)
    warehouse.execute(serving.sync_products, landing.since(PULL_START), AS_OF)
    return warehouse.read(serving.SERVING_PRODUCTS)


def import_order_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and return the margin of every order that has a cost and revenue record."""
    return (
        Warehouse.scratch(spark)
        .execute(serving.import_margins, Landing(spark, data_dir))
        .written.rows()
    )


def restore_serving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore nested orders from the legacy flat dump of the serving table."""
    return replica.restore_orders(Landing(spark, data_dir).read("export_records"))


def replica_reconciliation(
    spark: SparkSession, data_dir: str, since: date = date(2024, 3, 1)
) -> DataFrame:
    """Reconcile the serving table dump against the shop's orders by month."""
    orders = Landing(spark, data_dir).current("order_docs")
    return replica.reconcile_orders(
        orders, restore_serving_orders(spark, data_dir), since
    )


def _get_search_terms(landing: Landing, **terms_by_kind: Collection[str]) -> DataFrame:
    """Return the given searches as `kind` and `term` rows, or all landed requests if no terms are given."""
    if not any(terms_by_kind.values()):
        return landing.read("service_requests")
    kinds, terms = zip(
        *(
            (kind, term)
            for kind, kind_terms in terms_by_kind.items()
            for term in kind_terms
        ),
        strict=True,
    )
    return create_df_from_values(landing.spark, kind=kinds, term=terms)


def search_subscriptions(
    spark: SparkSession,
    data_dir: str,
    emails: Collection[str] = (),
    names: Collection[str] = (),
) -> DataFrame:
    """Return the matching subscriptions for each search by email substring or name."""
    landing = Landing(spark, data_dir)
    searches = _get_search_terms(
        landing, subscription_email=emails, subscription_name=names
    )
    return search.search_subscriptions(landing.current("subscription_docs"), searches)


def search_orders(
    spark: SparkSession,
    data_dir: str,
    emails: Collection[str] = (),
    names: Collection[str] = (),
) -> DataFrame:
    """Return the 50 latest orders for each search by email address or name."""
    landing = Landing(spark, data_dir)
    return search.search_orders(
        landing.current("order_docs"),
        _get_search_terms(landing, order_email=emails, order_name=names),
    )


def search_products(
    spark: SparkSession, data_dir: str, terms: Collection[str] = ()
) -> DataFrame:
    """Return up to 50 products for each search by name or SKU."""
    landing = Landing(spark, data_dir)
    return search.search_products(
        landing.current("product_docs"),
        _get_search_terms(landing, product_search=terms),
    )


def email_suggestions(
    spark: SparkSession, data_dir: str, prefixes: Collection[str] = ()
) -> DataFrame:
    """Return up to ten subscriber email addresses for each typeahead prefix."""
    landing = Landing(spark, data_dir)
    return search.suggest_emails(
        landing.current("subscription_docs"),
        _get_search_terms(landing, email_prefix=prefixes),
    )


def subscription_cards(
    spark: SparkSession, data_dir: str, subscription_ids: Collection[int] = ()
) -> DataFrame:
    """Return the display card for each subscription that staff looked up by id."""
    landing = Landing(spark, data_dir)
    requested_ids = landing.requested(
        "view_subscription", "subscription_id", instead=subscription_ids
    )
    return screens.build_subscription_cards(
        landing.current_among("subscription_docs", requested_ids)
    )


def subscription_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscriptions in pages of 20, with each customer's last order date."""
    landing = Landing(spark, data_dir)
    return screens.build_subscription_listing(
        landing.current("subscription_docs"), landing.current("order_docs")
    )


def subscription_page(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return one page of 20 subscriptions formatted for display, with each customer's last order date."""
    landing = Landing(spark, data_dir)
    page_df = stage(
        screens.get_subscription_page(landing.current("subscription_docs"), page)
    )
    orders = landing.current_for_addresses(
        "order_docs", "billing.email", page_df.select("email")
    )
    return screens.with_last_order_date(page_df, orders).orderBy(
        F.desc("subscription_id")
    )


def recent_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest subscriptions for the home screen."""
    subscriptions = Landing(spark, data_dir).current("subscription_docs")
    return screens.get_subscription_page(subscriptions, page_size=_RECENT_LIMIT).drop(
        "email"
    )


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders in pages of 20, newest first."""
    return screens.build_order_listing(Landing(spark, data_dir).current("order_docs"))


def order_page(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return one page of 20 orders formatted for display, newest first."""
    return screens.get_order_page(Landing(spark, data_dir).current("order_docs"), page)


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest orders for the home screen."""
    return screens.get_order_page(
        Landing(spark, data_dir).current("order_docs"), page_size=_RECENT_LIMIT
    )


def _load_for_same_customers(
    landing: Landing, name: str, documents: DataFrame
) -> DataFrame:
    return landing.current_for_addresses(
        name, "billing.email", documents.select(email_key("billing.email"))
    )


def subscription_order_history(
    spark: SparkSession, data_dir: str, subscription_ids: Collection[int] = ()
) -> DataFrame:
    """Join each subscription to the 50 latest orders with the same billing email."""
    landing = Landing(spark, data_dir)
    subscriptions = landing.current("subscription_docs")
    orders = landing.current("order_docs")
    if subscription_ids:
        subscriptions = subscriptions.filter(F.col("id").isin(*subscription_ids))
        orders = _load_for_same_customers(landing, "order_docs", subscriptions)
    return screens.build_order_history(subscriptions, orders)


def order_details(
    spark: SparkSession, data_dir: str, order_ids: Collection[int] = ()
) -> DataFrame:
    """Return each order with its margin and its customer's subscriptions, preferring the latest pull's version."""
    landing = Landing(spark, data_dir)
    fetches = landing.read("order_docs")
    subscriptions = landing.current("subscription_docs")
    if order_ids:
        fetches = fetches.filter(F.col("id").isin(*order_ids))
        subscriptions = _load_for_same_customers(landing, "subscription_docs", fetches)
    return screens.build_order_details(
        fetches,
        subscriptions,
        serving.compute_order_margins(landing.read("order_costs")),
        PULL_START,
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with orders, lifetime revenue and margin, subscriptions and CRM contact."""
    landing = Landing(spark, data_dir)
    documents = landing.current("order_docs"), landing.current("subscription_docs")
    margins = serving.compute_order_margins(landing.read("order_costs"))
    return customers.build_customer_overview(
        *documents, margins, landing.read("crm_contacts")
    )


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order and subscription ids, one per row."""
    landing = Landing(spark, data_dir)
    return customers.build_customer_records(
        landing.current("order_docs"), landing.current("subscription_docs")
    )


def serve_staff_lookups(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Publish the serving tables, then answer every staff search and view request from those tables alone."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.run("load_wide_tables") as run:
        run.together(
            lambda: backfill_subscriptions(run, landing),
            lambda: correct_orders(run, landing),
        )
    warehouse.execute(serving.sync_serving_copy, limit)
    return warehouse.execute(desk.answer_lookups, landing).written.rows()


def apply_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply schedule edits and return each edited subscription's new and previous status and schedule."""
    applied = Warehouse.scratch(spark).execute(
        edits.apply_schedule_edits, Landing(spark, data_dir)
    )
    return applied.drop("last_request_id", "patch")


def apply_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply address edits and return each requested address, its missing fields and whether it was applied."""
    return (
        Warehouse.scratch(spark)
        .execute(edits.apply_address_edits, Landing(spark, data_dir))
        .drop("email", "phone")
    )


def reconcile_subscription_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item updates, removals and additions that give each subscription its requested products."""
    applied = Warehouse.scratch(spark).execute(
        edits.apply_product_edits, Landing(spark, data_dir)
    )
    lines = applied.select("subscription_id", "request_id", F.inline("lines"))
    line_columns = ["line_id", "product_id", "quantity", "total"]
    return lines.select(
        "subscription_id", "action", "line_no", "request_id", *line_columns
    )


def resolve_subscription_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single resolved shipping line for each edited subscription."""
    resolved = edits.product_edits(
        *edits.load_requests_and_subscriptions(
            Landing(spark, data_dir), "edit_products"
        )
    )
    return resolved.filter(is_accepted()).select(
        "subscription_id", "request_id", "shipping.*"
    )


def queued_subscription_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all schedule, address and product edits and return the shop API calls queued in the outbox."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(edits.apply_edits, landing)
    return warehouse.read(edits.SUBSCRIPTION_OUTBOX)


def fulfilment_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligibility of each forwarding request, with the rejection reason if any."""
    landing = Landing(spark, data_dir)
    requests = landing.requests("forward_order")
    return fulfilment.check_eligibility(
        requests, landing.current_among("order_docs", requests.select("order_id"))
    )


def forward_orders_to_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward orders to fulfilment and return each shipment with its parsed addresses and line items."""
    forwarded = (
        Warehouse.scratch(spark)
        .execute(fulfilment.forward_orders, Landing(spark, data_dir))
        .written.rows()
    )
    field_aliases = {
        "Street": "street",
        "HouseNumber": "number",
        "HouseNumberAddition": "addition",
    }
    return forwarded.selectExpr(
        "order_id",
        "request_id",
        "planned_shipment",
        "b2b",
        *(
            f"{address_type}.{field} AS {address_type}_{alias}"
            for address_type in ("delivery", "invoice")
            for field, alias in field_aliases.items()
        ),
        "lines.Sku AS skus",
        "lines.OrderedQuantity AS quantities",
    )


def mark_fulfilment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the requested orders and return the fulfilment tracking columns of all serving orders."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    orders = serving.build_serving_orders(
        build_wide_orders(landing.current("order_docs"))
    )
    with warehouse.run("publish_and_forward") as run:
        run.together(
            lambda: run.replace(serving.SERVING_ORDERS, orders),
            lambda: fulfilment.forward_orders(run, landing),
        )
    warehouse.execute(fulfilment.mark_forwarded)
    tracked_orders = warehouse.read(fulfilment.TRACKED_ORDERS)
    tracking_columns = [
        column for column in tracked_orders.columns if column.startswith("fulfilment_")
    ]
    return tracked_orders.select(
        F.col("id").alias("order_id"), "status", *tracking_columns
    )
