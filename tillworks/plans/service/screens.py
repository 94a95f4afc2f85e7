"""Customer service screens: subscription cards, paginated listings and order details.

Subscriptions and orders are joined on billing email address.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import labels
from tillworks.functions.lists import transform_or_empty
from tillworks.functions.nulls import fill_null, empty_if_null
from tillworks.functions.numbers import amount, parse_amount_or_zero, sum_amounts
from tillworks.functions.text import email_key, full_name
from tillworks.functions.times import format_time_of_day, timestamp_literal, time
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import (
    first_per_key,
    newest_first,
    get_page,
    paginate,
    top_n_per_key,
)

PAGE_SIZE = 20
HISTORY_LENGTH = 50


def order_summary_columns() -> list[Column]:
    """Return the summary columns shown in order listings."""
    return [
        F.col("id").alias("order_id"),
        time("date_created").alias("date_created"),
        F.col("status"),
        amount("total").alias("total"),
    ]


def _email() -> Column:
    return email_key("billing.email").alias("email")


def _customer_name() -> Column:
    return full_name("billing.first_name", "billing.last_name").alias("customer_name")


def build_subscription_cards(subscriptions: DataFrame) -> DataFrame:
    """Format each subscription for display. An unparseable payment date falls back to the raw source value."""
    raw_due_date = fill_null("next_payment_date_gmt", "")
    due_date = F.col("due")
    formatted_due_date = F.concat(
        F.date_format(F.to_date(due_date), "dd MMMM yyyy "),
        format_time_of_day(due_date),
    )
    return subscriptions.withColumn("due", time("next_payment_date_gmt")).select(
        F.col("id").alias("subscription_id"),
        _customer_name(),
        labels.status_label("status", labels.SUBSCRIPTION_CARD_LABELS).alias(
            "status_display"
        ),
        F.substring_index(raw_due_date, "T", 1).alias("next_payment_day"),
        F.coalesce(formatted_due_date, raw_due_date).alias("next_payment_display"),
        fill_null(format_time_of_day(due_date, hours_ahead=1), "00:00").alias(
            "next_payment_clock"
        ),
        parse_amount_or_zero("total").cast("string").alias("total_display"),
        sum_amounts("shipping_lines.total").alias("shipping_cost"),
        transform_or_empty(
            "shipping_lines.method_title", lambda title: fill_null(title, "Onbekend")
        ).alias("shipping_methods"),
    )


def with_last_order_date(subscriptions: DataFrame, orders: DataFrame) -> DataFrame:
    """Replace each subscription's `email` with the latest order date for that email, across all order statuses."""
    last_order_dates = orders.groupBy(_email()).agg(
        F.max(time("date_created")).alias("last_order_date")
    )
    return lookup(
        subscriptions, last_order_dates, ["email"], spread_by="subscription_id"
    ).drop("email")


def build_subscription_listing(
    subscriptions: DataFrame, orders: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all subscriptions, ordered by id descending."""
    summaries = subscriptions.select(
        F.col("id").alias("subscription_id"), "status", _email()
    )
    listing = paginate(
        with_last_order_date(summaries, orders), [F.desc("subscription_id")], page_size
    )
    return listing.select(
        "subscription_id", "row_no", "page", "total_pages", "status", "last_order_date"
    )


def get_subscription_page(
    subscriptions: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of subscriptions, ordered by id descending."""
    summaries = subscriptions.select(
        F.col("id").alias("subscription_id"),
        _customer_name(),
        labels.status_label("status", labels.SUBSCRIPTION_LIST_LABELS).alias(
            "status_display"
        ),
        labels.frequency_label(F.col("billing_interval"), "billing_period").alias(
            "frequency"
        ),
        amount("total").alias("total"),
        _email(),
    )
    return get_page(summaries, [F.desc("subscription_id")], page, page_size)


def build_order_listing(orders: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate all orders, newest first."""
    summaries = orders.select(*order_summary_columns(), _customer_name())
    listing = paginate(summaries, newest_first("date_created", "order_id"), page_size)
    return listing.select(
        "order_id", "row_no", "page", "total_pages", *summaries.drop("order_id").columns
    )


def get_order_page(
    orders: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of orders, newest first."""
    status_display = labels.status_label("status", labels.ORDER_LIST_LABELS).alias(
        "status_display"
    )
    summaries = orders.select(
        *order_summary_columns(), status_display, _customer_name()
    )
    return get_page(
        summaries, newest_first("date_created", "order_id"), page, page_size
    )


def get_latest_orders_by_email(
    orders: DataFrame, limit: int, rank_column: str
) -> DataFrame:
    """Return the latest `limit` orders per `email`. Limiting early reduces skew from hot keys in downstream joins."""
    summaries = orders.select(_email(), *order_summary_columns()).filter(
        F.col("email").isNotNull()
    )
    return top_n_per_key(
        summaries,
        ["email"],
        newest_first("date_created", "order_id"),
        limit,
        rank_column,
    )


def build_order_history(
    subscriptions: DataFrame, orders: DataFrame, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Join each subscription to its customer's latest orders. Unmatched ones get one placeholder row with rank 0."""
    subscribers = subscriptions.select(F.col("id").alias("subscription_id"), _email())
    history = lookup(
        subscribers,
        get_latest_orders_by_email(orders, limit, "order_rank"),
        ["email"],
        "subscription_id",
    )
    return history.select(
        "subscription_id",
        fill_null("order_rank", 0).alias("order_rank"),
        "order_id",
        "date_created",
        F.col("status").alias("order_status"),
        "total",
    )


def build_order_details(
    fetches: DataFrame,
    subscriptions: DataFrame,
    margins: DataFrame,
    live_since: datetime,
) -> DataFrame:
    """Deduplicate orders, preferring live fetches, and enrich each with its margin and its customer's subscriptions."""
    is_live = F.col("fetched_at") >= timestamp_literal(live_since)
    orders = first_per_key(fetches, ["id"], [is_live.desc(), F.desc("fetch_id")])
    subscriptions_with_email = subscriptions.select("id", "status", _email()).filter(
        F.col("email").isNotNull()
    )
    customer_subscriptions = subscriptions_with_email.groupBy("email").agg(
        F.sort_array(F.collect_list("id")).alias("subscription_ids"),
        F.count_if(F.col("status") == "active").alias("active_subscriptions"),
    )
    origin = F.when(is_live, "live").otherwise("serving").alias("origin")
    orders_with_margins = orders.select(
        *order_summary_columns(), origin, _email()
    ).join(margins, "order_id", "left")
    return lookup(
        orders_with_margins, customer_subscriptions, ["email"], spread_by="order_id"
    ).select(
        "order_id",
        "origin",
        "status",
        "total",
        empty_if_null("subscription_ids").alias("subscription_ids"),
        fill_null("active_subscriptions", 0).alias("active_subscriptions"),
        "margin",
        "margin_percentage",
    )
