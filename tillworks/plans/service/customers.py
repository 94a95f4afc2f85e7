"""Customer views keyed by normalised billing email. Row size stays bounded as a customer's history grows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import MONEY_TYPE, parse_amount_or_zero, sum_money
from tillworks.functions.text import email_key
from tillworks.functions.times import time
from tillworks.plans.analytics.sales import SOLD_STATUSES
from tillworks.plans.crm.contacts import get_contacts_by_email


def _key_by_billing_email(documents: DataFrame) -> DataFrame:
    return documents.withColumn("email", email_key("billing.email")).filter(
        F.isnotnull("email")
    )


def build_customer_records(orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per order and per subscription, keyed by customer email."""
    order_records = _key_by_billing_email(orders).selectExpr(
        "email", "'order' AS kind", "id AS record_id", "status"
    )
    return order_records.union(
        _key_by_billing_email(subscriptions).selectExpr(
            "email", "'subscription'", "id", "status"
        )
    )


def build_customer_overview(
    orders: DataFrame, subscriptions: DataFrame, margins: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return one row per customer with order and subscription metrics, sales revenue and margin, and CRM contact.

    Each side is aggregated by email before the joins on email, so large customers do not cause join skew.
    """
    is_sold = F.col("status").isin(*SOLD_STATUSES)
    is_active = F.col("status") == "active"
    orders_with_margin = _key_by_billing_email(orders).join(
        margins.selectExpr("order_id AS id", "margin"), "id", "left"
    )
    order_metrics = orders_with_margin.groupBy("email").agg(
        F.count("*").alias("orders"),
        F.min(time("date_created")).alias("first_order_date"),
        F.max(time("date_created")).alias("last_order_date"),
        F.count_if(is_sold).alias("sold_orders"),
        sum_money(F.when(is_sold, parse_amount_or_zero("total"))).alias("revenue"),
        F.count(F.when(is_sold, F.col("margin"))).alias("costed_orders"),
        F.sum(F.when(is_sold, F.col("margin"))).try_cast(MONEY_TYPE).alias("margin"),
    )
    subscription_metrics = _key_by_billing_email(subscriptions).groupBy("email")
    subscription_metrics = subscription_metrics.agg(
        F.count("*").alias("subscriptions"),
        F.count_if(is_active).alias("active_subscriptions"),
        F.min(F.when(is_active, time("next_payment_date_gmt"))).alias(
            "next_payment_date"
        ),
    )
    zero_fill_columns = [
        "orders",
        "sold_orders",
        "revenue",
        "costed_orders",
        "subscriptions",
        "active_subscriptions",
    ]
    customers = order_metrics.join(subscription_metrics, "email", "full").withColumns(
        {name: fill_null(name, 0) for name in zero_fill_columns}
    )
    return customers.join(
        get_contacts_by_email(contacts).select("email", "contact_id"), "email", "left"
    )
