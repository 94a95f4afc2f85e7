"""Query entry points that run the wide-table jobs against a landing directory and return their output."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF, PULL_START
from tillworks.plans.pulls import replay_pulls
from tillworks.plans.wide import merges
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing


def backfill_wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2020 through 2024 and return the wide orders table."""
    result = Warehouse.scratch(spark).execute(
        merges.backfill_orders, Landing(spark, data_dir)
    )
    return result.written.rows().drop("fetch_id")


def backfill_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier pulls, then run a full order backfill and return its insert and update counts per year."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(merges.backfill_orders, landing.before(PULL_START))
    warehouse.execute(merges.backfill_orders, landing)
    return warehouse.read(merges.BACKFILLED_YEARS)


def backfill_wide_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the wide subscriptions table."""
    return (
        Warehouse.scratch(spark)
        .execute(merges.backfill_subscriptions, Landing(spark, data_dir))
        .written.rows()
    )


def correct_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the last seven days and return each row of the wide orders table with its merge action."""
    merged = replay_pulls(
        spark, data_dir, merges.correct_orders, as_of=AS_OF
    ).with_actions()
    order_columns = [
        "status",
        "billing_email",
        "total",
        "date_created",
        "date_modified",
    ]
    array_columns = [
        "lineitems_id",
        "lineitems_quantity",
        "lineitems_total",
        "discount_code",
    ]
    return merged.select("order_id", "action", *order_columns, *array_columns)


def correct_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest pull and return each row of the wide subscriptions table with its merge action."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(merges.backfill_subscriptions, landing.before(PULL_START))
    merged = warehouse.execute(
        merges.correct_subscriptions, landing.since(PULL_START)
    ).with_actions()
    schedule_columns = [
        "status",
        "billing_interval",
        "billing_period",
        "total",
        "next_payment_date",
        "end_date",
    ]
    array_columns = [
        column for column in merged.columns if column.startswith("lineitems_")
    ]
    return merged.select("subscription_id", "action", *schedule_columns, *array_columns)
