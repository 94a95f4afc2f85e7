"""Audit, KPI and forecast queries over a landing folder."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF, PULL_START
from tillworks.plans.analytics import (
    churn,
    cohorts,
    demand,
    identity,
    sales,
    subscriptions,
)
from tillworks.plans.catalog.labels import build_product_labels
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing


def _read_sold_lines(landing: Landing) -> DataFrame:
    return sales.get_sold_lines(
        landing.current("order_docs"), build_product_labels(landing)
    )


def subscription_price_audit(
    spark: SparkSession,
    data_dir: str,
    target_price: Decimal = subscriptions.TARGET_PRICE,
    exempt_ids: Collection[int] = subscriptions.EXEMPT_IDS,
) -> DataFrame:
    """Find active subscriptions with a line price that differs from the target or a total that does not reconcile."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return warehouse.execute(
        subscriptions.audit_prices, landing, target_price, exempt_ids
    ).written.rows()


def subscription_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription count and value by status, with the dashboard's headline metrics."""
    return subscriptions.summarize_by_status(
        Landing(spark, data_dir).current("subscription_docs")
    )


def subscription_kpi_snapshots(
    spark: SparkSession, data_dir: str, today: date = AS_OF.date()
) -> DataFrame:
    """Return daily snapshots of the seven subscription KPIs for the month to date."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return warehouse.execute(
        subscriptions.export_key_figures, landing, today.replace(day=1), today
    ).written.rows()


def subscription_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return monthly subscription retention for each start-month cohort."""
    return cohorts.compute_retention(
        Landing(spark, data_dir).current("subscription_docs"), as_of
    )


def monthly_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and value for every calendar month."""
    return sales.aggregate_monthly_orders(
        Landing(spark, data_dir).current("order_docs")
    )


def monthly_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing twelve months."""
    return sales.estimate_monthly_buyers(Landing(spark, data_dir).current("order_docs"))


def product_family_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and product family over the full order history."""
    return sales.aggregate_family_sales(_read_sold_lines(Landing(spark, data_dir)))


def family_demand_forecast(
    spark: SparkSession, data_dir: str, today: date = AS_OF.date(), weeks: int = 4
) -> DataFrame:
    """Backtest each product family's forecast against actual sales over the most recent full weeks."""
    start_date = today - timedelta(days=today.weekday(), weeks=weeks)
    return demand.forecast_family_demand(
        _read_sold_lines(Landing(spark, data_dir)), start_date, weeks
    )


def renewal_demand_against_stock(
    spark: SparkSession, data_dir: str, today: date = AS_OF.date(), weeks: int = 8
) -> DataFrame:
    """Compare each SKU's renewal demand over the coming weeks with its available stock."""
    landing = Landing(spark, data_dir)
    demand_df = demand.forecast_renewal_demand(
        landing.current("subscription_docs"),
        today,
        today + timedelta(weeks=weeks, days=-1),
    )
    return demand.compute_shortfalls(
        demand_df, demand.get_available_stock(landing.read("provider_responses"))
    )


def subscription_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previously active subscription's churn probability and actual outcome as of the latest pull."""
    landing = Landing(spark, data_dir)
    previous_df = landing.before(PULL_START).current("subscription_docs")
    latest_df = landing.since(PULL_START).current("subscription_docs")
    return churn.scores(
        churn.build_labeled_examples(previous_df, latest_df, PULL_START.date())
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of email addresses linked by shared customer ids."""
    source_dfs = map(
        Landing(spark, data_dir).current,
        ("order_docs", "subscription_docs", "customer_docs"),
    )
    return identity.cluster_emails(identity.extract_identity_pairs(*source_dfs))
