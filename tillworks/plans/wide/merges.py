"""Backfill and correction jobs for the wide tables. Merges upsert entire rows and never delete.

Unparseable values become nulls. A record is rejected only if it lacks an id, or the year that a backfill needs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import transform_or_empty
from tillworks.functions.nulls import fill_null
from tillworks.operators.rejects import flag_missing_values
from tillworks.plans.pulls import read_latest_documents, read_recent_orders
from tillworks.plans.wide.tables import (
    FETCHED_ORDERS,
    WIDE_SUBSCRIPTIONS,
    build_wide_orders,
    build_wide_subscriptions,
)
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table
from tillworks.sources.landing import Landing

CORRECTION_DAYS = 7

BACKFILLED_YEARS = Table(
    "backfilled_years", "year int, inserted bigint, updated bigint", key=("year",)
)


def backfill_orders(
    run: Run, pull: Landing, first_year: int = 2020, last_year: int = 2024
) -> Change:
    """Upsert the orders created in a range of years, and record insert and update counts per year.

    Orders without a parseable creation date could belong to any year, so they are routed to the rejects.
    """
    in_range_or_undated = fill_null(
        F.year("date_created").between(first_year, last_year), True
    )
    orders = build_wide_orders(
        read_latest_documents(run, pull, "order_docs"), "fetch_id"
    ).filter(in_range_or_undated)
    result = _merge_orders(run, flag_missing_values(orders, "order_id", "date_created"))
    run.merge(BACKFILLED_YEARS, _count_actions_by_year(result.written_with_actions()))
    return result


def _merge_orders(run: Run, orders: DataFrame) -> Change:
    """Upsert orders. If the streaming job also writes the table, preserve its `fetches` count and any newer rows."""
    target = run.read(FETCHED_ORDERS)
    if "fetches" in target.columns:
        streamed = target.filter(F.isnotnull("fetches")).selectExpr(
            "order_id", "fetch_id AS streamed", "fetches"
        )
        is_stale = fill_null(F.col("fetch_id") < F.col("streamed"), False)
        orders = (
            orders.join(streamed, "order_id", "left").filter(~is_stale).drop("streamed")
        )
    return run.merge(FETCHED_ORDERS, orders)


def _count_actions_by_year(merged: DataFrame) -> DataFrame:
    return merged.groupBy(F.year("date_created").alias("year")).agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
    )


def backfill_subscriptions(run: Run, pull: Landing) -> Change:
    """Upsert all subscriptions, regardless of status or age."""
    subscriptions = build_wide_subscriptions(
        read_latest_documents(run, pull, "subscription_docs")
    )
    return run.merge(
        WIDE_SUBSCRIPTIONS, flag_missing_values(subscriptions, "subscription_id")
    )


def correct_orders(
    run: Run, pull: Landing, as_of: datetime | None = None, days: int = CORRECTION_DAYS
) -> Change:
    """Upsert the orders created within the `days` lookback window, or all orders in the pull if `as_of` is None."""
    return _merge_orders(
        run,
        flag_missing_values(
            build_wide_orders(read_recent_orders(run, pull, as_of, days), "fetch_id"),
            "order_id",
        ),
    )


def correct_subscriptions(run: Run, pull: Landing) -> Change:
    """Upsert all subscriptions in the pull. Unlike the backfill, this fills null line item values with 0."""
    subscriptions = build_wide_subscriptions(
        read_latest_documents(run, pull, "subscription_docs")
    )
    array_columns = [
        column for column in subscriptions.columns if column.startswith("lineitems_")
    ]
    filled = subscriptions.withColumns(
        {
            column: transform_or_empty(column, lambda value: fill_null(value, 0))
            for column in array_columns
        }
    )
    return run.merge(WIDE_SUBSCRIPTIONS, flag_missing_values(filled, "subscription_id"))
