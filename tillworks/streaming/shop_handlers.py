"""Handlers that turn individual deliveries into API requests to the shop and the ad platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import email_key
from tillworks.operators.ranking import first_per_key, newest_first
from tillworks.plans.deliveries import actions
from tillworks.plans.deliveries.accounts import read_current_accounts
from tillworks.sinks.outbox import build_outbox_rows, outbox_table
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table, partition_by_id_range
from tillworks.streaming.router import HandlerBatch

SHOP_OUTBOX = outbox_table("shop")
AUDIENCE_OUTBOX = outbox_table("audience")
GIFT_ORDERS = Table(
    "gift_orders",
    "delivery_id bigint, outcome string, email string, first_name string, product_id bigint, customer_id bigint",
)
PAYMENT_SHIFTS = Table(
    "payment_shifts",
    """delivery_id bigint, subscription_id bigint, outcome string, old_next_payment timestamp_ntz,
    new_next_payment timestamp_ntz, received_at timestamp_ntz""",
)
NEXT_PAYMENTS = Table(
    "next_payments",
    "subscription_id bigint, received_at timestamp_ntz, delivery_id bigint, new_next_payment timestamp_ntz",
    key=("subscription_id",),
    partition_by=partition_by_id_range("subscription_id"),
)
AUDIENCE = Table(
    "audience",
    f"delivery_id bigint, {', '.join(f'{key} string' for key in actions.AUDIENCE_FIELDS)}",
)


def order_gifts(run: Run, batch: HandlerBatch) -> DataFrame:
    """Queue a completed, paid order of one unit for every eligible contact event."""
    emails = batch.deliveries.select(email_key("payload.contact.email"))
    customers = read_current_accounts(run, batch.landing, emails)
    classified = actions.build_gift_orders(
        batch.deliveries, customers, batch.landing.read("product_docs")
    )
    gifts = run.append(GIFT_ORDERS, classified).written.rows()
    created = gifts.filter(F.col("outcome") == "created")
    order = F.struct(
        "customer_id",
        F.struct("first_name", "email").alias("billing"),
        F.array(F.struct("product_id", F.lit(1).alias("quantity"))).alias("line_items"),
        F.lit("completed").alias("status"),
        F.lit(True).alias("set_paid"),
        F.lit("bacs").alias("payment_method"),
    )
    run.append(
        SHOP_OUTBOX,
        build_outbox_rows(run, created, "POST", "orders", order, cause=["delivery_id"]),
    )
    return gifts.select("delivery_id", "outcome")


def shift_payments(run: Run, batch: HandlerBatch) -> DataFrame:
    """Queue the earlier payment date for every rescheduled subscription, in event order.

    A late event that arrives after a newer one was queued reuses the newer date, so a stale date never overwrites it.
    """

    def get_latest_shifts(shifts: DataFrame) -> DataFrame:
        return first_per_key(
            shifts, NEXT_PAYMENTS.key, newest_first("received_at", "delivery_id")
        )

    shifts = run.append(
        PAYMENT_SHIFTS, actions.compute_payment_shifts(batch.deliveries)
    ).written.rows()
    moved = shifts.filter(F.col("outcome") == "moved")
    previously_queued, _ = run.accumulate(
        NEXT_PAYMENTS, get_latest_shifts(moved), get_latest_shifts
    )
    event = F.struct("received_at", "delivery_id", "new_next_payment")
    joined = moved.join(
        previously_queued.select("subscription_id", event.alias("queued")),
        "subscription_id",
        "left",
    )
    resource = F.format_string("subscriptions/%d", "subscription_id")
    update = F.struct(
        F.greatest(event, "queued")["new_next_payment"].alias("next_payment_date")
    )
    event_ordering = {
        "event_at": F.col("received_at"),
        "position": F.col("delivery_id"),
    }
    run.append(
        SHOP_OUTBOX,
        build_outbox_rows(
            run, joined, "PUT", resource, update, ["delivery_id"], **event_ordering
        ),
    )
    return shifts.select("delivery_id", "outcome")


def extend_audience(run: Run, batch: HandlerBatch) -> None:
    """Queue the hashed billing details of every new customer. No plaintext PII is written."""
    members = run.append(
        AUDIENCE, actions.hash_audience_fields(batch.deliveries)
    ).written.rows()
    keys = list(actions.AUDIENCE_FIELDS)
    upload = F.struct(
        F.lit([key.upper() for key in keys]).alias("schema"),
        F.array(F.array(*keys)).alias("data"),
    )
    run.append(
        AUDIENCE_OUTBOX,
        build_outbox_rows(run, members, "POST", "users", upload, cause=["delivery_id"]),
    )
