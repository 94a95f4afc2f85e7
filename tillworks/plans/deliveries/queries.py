"""Webhook delivery reports, exposed as queries on a landing folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.deliveries import handling
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing

# Dummy secret used to sign the sample deliveries.
EXAMPLE_SECRET = "example-secret"


def verify_webhook_signatures(
    spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Classify each delivery's signature as valid, invalid or missing."""
    return handling.verify_signatures(
        Landing(spark, data_dir).read("webhook_deliveries"), secret
    )


def delivery_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's outcome after up to five retries, read back from the three outcome tables."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(handling.sort_outcomes, Landing(spark, data_dir))
    return reduce(DataFrame.unionByName, map(warehouse.read, handling.OUTCOME_TABLES))


def run_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and error entries from the event handler logs."""
    return (
        Warehouse.scratch(spark)
        .execute(handling.log_handler_runs, Landing(spark, data_dir))
        .written.rows()
    )


def delivery_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail latency per route and week."""
    return handling.estimate_latency_percentiles(
        Landing(spark, data_dir).read("webhook_deliveries")
    )
