"""Track each contact's count of running subscriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.text import email_key, matches
from tillworks.operators import counters
from tillworks.operators.lookup import lookup
from tillworks.operators.staging import stage
from tillworks.plans.crm.contacts import (
    billing_email,
    get_contacts_by_email,
    field_entry,
)
from tillworks.sources.payloads import with_payload

# CRM ids of the counter field and the subscriber tag.
COUNTER_FIELD = 21
SUBSCRIBER_TAG = 115

INCREASE_ROUTE = "increase_ac_abo_field"
DECREASE_ROUTE = "decrease_ac_abo_field"

RUNNING_STATUSES = ("active", "processing", "on-hold")
ENDED_STATUSES = ("expired", "cancelled", "pending-cancel")
TAGGED_STATUSES = ("active", "processing")

EVENT_ORDER = ["received_at", "delivery_id"]


def counter_value(entry: Column) -> Column:
    """Parse a field entry's value as a count, defaulting to 0 unless it consists of 1 to 18 digits."""
    return F.when(
        matches(entry["value"], "[0-9]{1,18}"), entry["value"].try_cast("bigint")
    ).otherwise(0)


def _get_stored_counters(contacts: DataFrame, output_col: str) -> DataFrame:
    return get_contacts_by_email(contacts).select(
        "email",
        "contact_id",
        counter_value(field_entry(COUNTER_FIELD)).alias(output_col),
    )


def with_delta(deliveries: DataFrame) -> DataFrame:
    """Filter to deliveries that increment or decrement the counter, and add a `delta` of +1 or -1."""
    route = F.col("route")
    status = F.col("payload.status")
    is_increment = (route == INCREASE_ROUTE) & status.isin(*RUNNING_STATUSES)
    is_decrement = (route == DECREASE_ROUTE) & status.isin(*ENDED_STATUSES)
    return deliveries.filter(is_increment | is_decrement).withColumn(
        "delta", F.when(is_increment, 1).otherwise(-1)
    )


def build_counter_history(deliveries: DataFrame, contacts: DataFrame) -> DataFrame:
    """Replay raw deliveries to compute each contact's counter value before and after every counter event."""
    counter_events = with_delta(
        with_payload(
            deliveries.filter(F.col("route").isin(INCREASE_ROUTE, DECREASE_ROUTE))
        )
    )
    deduplicated = stage(
        counter_events.select(
            "delivery_id", "received_at", "delta", billing_email()
        ).distinct()
    )
    initial_counts = _get_stored_counters(contacts, "start").join(
        deduplicated.select("email").distinct(), "email"
    )
    matched_events = lookup(
        deduplicated, initial_counts, ["email"], spread_by="delivery_id", how="inner"
    )
    deltas = matched_events.select(
        "delivery_id", "contact_id", "received_at", "delta", "start"
    )
    return counters.compute_counter_history(
        deltas, ["contact_id"], EVENT_ORDER, "delta", "start"
    ).drop("start")


def find_counter_drift(contacts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the e-mail addresses whose CRM counter differs from the shop's count of running subscriptions."""
    crm_counts = _get_stored_counters(contacts, "crm_count")
    running_subscriptions = subscriptions.filter(
        F.col("status").isin(*RUNNING_STATUSES)
    )
    subscribers = running_subscriptions.select(
        email_key("billing.email").alias("email")
    ).dropna()
    shop_counts = subscribers.groupBy("email").agg(F.count("*").alias("shop_count"))
    joined = crm_counts.join(shop_counts, "email", "full").withColumns(
        {name: fill_null(name, 0) for name in ("crm_count", "shop_count")}
    )
    return joined.withColumn(
        "difference", F.col("crm_count") - F.col("shop_count")
    ).filter(F.col("difference") != 0)
