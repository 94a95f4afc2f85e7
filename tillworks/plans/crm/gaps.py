"""Detect order events that never reached the CRM, for example while a webhook was disabled."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import integer
from tillworks.functions.text import email_key
from tillworks.functions.times import timestamp_literal, time
from tillworks.operators.lookup import lookup
from tillworks.plans.analytics.sales import SOLD_STATUSES
from tillworks.plans.crm.contacts import get_contacts_by_email
from tillworks.plans.crm.products import FIELDS_ROUTE, TAGS_ROUTE
from tillworks.sources.payloads import with_payload

DELIVERY_DAYS = 60
"""Days of delivery history available in the landing zone."""


def is_event_expected(as_of: datetime, days: int = DELIVERY_DAYS) -> Column:
    """Check whether an order is sold and was created in the `days` up to `as_of`, so its events should have landed."""
    created_at = time("date_created")
    in_period = (created_at > timestamp_literal(as_of - timedelta(days=days))) & (
        created_at <= timestamp_literal(as_of)
    )
    return F.col("status").isin(*SOLD_STATUSES) & in_period


def find_missed_events(
    orders: DataFrame, deliveries: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return each (order, route) pair with no payload matching the order id, along with the contact to correct."""
    routes = [FIELDS_ROUTE, TAGS_ROUTE]
    payloads = with_payload(deliveries.filter(F.col("route").isin(routes)))
    received = payloads.select(
        integer("payload.id").alias("order_id"), "route"
    ).distinct()
    expected = orders.select(
        F.col("id").alias("order_id"),
        F.explode(F.lit(routes)).alias("route"),
        time("date_created").alias("date_created"),
        email_key("billing.email").alias("email"),
    )
    missed = expected.join(received, ["order_id", "route"], "left_anti")
    with_contact = lookup(
        missed,
        get_contacts_by_email(contacts).select("email", "contact_id"),
        ["email"],
        spread_by="order_id",
    )
    return with_contact.select(*expected.columns, "contact_id")
