"""CRM batch checks, exposed as queries on a landing folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF
from tillworks.plans.crm import gaps, subscriptions
from tillworks.sources.landing import Landing


def subscription_counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's subscription counter before and after every landed event."""
    landing = Landing(spark, data_dir)
    return subscriptions.build_counter_history(
        landing.read("webhook_deliveries"), landing.read("crm_contacts")
    )


def subscription_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose stored counter differs from the shop's count of running subscriptions."""
    landing = Landing(spark, data_dir)
    return subscriptions.find_counter_drift(
        landing.read("crm_contacts"), landing.current("subscription_docs")
    )


def missed_order_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = gaps.DELIVERY_DAYS,
) -> DataFrame:
    """Return the recently sold orders whose events never reached the CRM handlers."""
    landing = Landing(spark, data_dir)
    sold_orders = landing.current_where(
        "order_docs", gaps.is_event_expected(as_of, days)
    )
    return gaps.find_missed_events(
        sold_orders, landing.read("webhook_deliveries"), landing.read("crm_contacts")
    )
