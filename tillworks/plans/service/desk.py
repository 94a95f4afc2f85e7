"""Customer service screens built from the serving tables, without reading any raw documents."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import labels
from tillworks.functions.numbers import sum_money
from tillworks.functions.text import email_key, full_name
from tillworks.functions.times import trunc_to_month
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import newest_first, add_row_numbers_per_key, get_page
from tillworks.operators.staging import stage
from tillworks.plans.service import search
from tillworks.plans.service.screens import PAGE_SIZE
from tillworks.plans.service.serving import (
    ORDER_LINES_SCHEMA,
    SERVING_ORDERS,
    SERVING_SUBSCRIPTIONS,
)
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table
from tillworks.sources.landing import Landing

VIEW_SUBSCRIPTION = "view_subscription"
LOOKUP_KINDS = (
    "subscription_email",
    "subscription_name",
    "order_email",
    "order_name",
    VIEW_SUBSCRIPTION,
)

_DISPLAY_SCHEMA = f"""record_id bigint, customer_name string, status_display string, total decimal(18,2), frequency string,
    last_order_date timestamp_ntz, line_items {ORDER_LINES_SCHEMA}"""

LOOKUP_RESULTS = Table(
    "lookup_results", f"kind string, term string, result_rank int, {_DISPLAY_SCHEMA}"
)
EMPTY_LOOKUPS = Table("empty_lookups", "kind string, term string")
SUBSCRIPTION_PAGE = Table("subscription_page", _DISPLAY_SCHEMA)
ORDER_PAGE = Table("order_page", f"{_DISPLAY_SCHEMA}, date_created timestamp_ntz")
HOME_FIGURES = Table(
    "home_figures", "figure string, records bigint, value decimal(18,2)"
)


def _customer_name() -> Column:
    return full_name("billing_first_name", "billing_last_name").alias("customer_name")


def _rename_order_columns(orders: DataFrame) -> DataFrame:
    return orders.withColumnsRenamed({"id": "order_id", "created_date": "date_created"})


def _format_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return orders.select(
        *extra_columns,
        F.col("order_id").alias("record_id"),
        _customer_name(),
        labels.status_label("status", labels.ORDER_LIST_LABELS).alias("status_display"),
        "total",
        F.from_json("line_items", ORDER_LINES_SCHEMA).alias("line_items"),
    )


def _format_subscriptions(
    subscriptions: DataFrame,
    orders: DataFrame,
    status_labels: dict[str, str],
    *extra_columns: str,
) -> DataFrame:
    email = email_key("billing_email").alias("email")
    label = labels.status_label("status", status_labels).alias("status_display")
    formatted = subscriptions.select(
        *extra_columns,
        F.col("id").alias("record_id"),
        _customer_name(),
        label,
        "total",
        "frequency",
        email,
    )
    last_order_dates = orders.groupBy(email).agg(
        F.max("created_date").alias("last_order_date")
    )
    return lookup(formatted, last_order_dates, ["email"], spread_by="record_id").drop(
        "email"
    )


def get_distinct_lookups(requests: DataFrame) -> DataFrame:
    """Return the distinct `kind` and `term` pairs of lookup requests. Views use the subscription id as the term."""
    term = F.when(
        F.col("kind") == VIEW_SUBSCRIPTION, F.col("subscription_id").cast("string")
    ).otherwise(F.col("term"))
    return (
        requests.filter(F.col("kind").isin(*LOOKUP_KINDS))
        .select("kind", term.alias("term"))
        .distinct()
    )


def get_subscription_results(
    subscriptions: DataFrame, orders: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return all matching subscriptions per lookup, ranked by descending id. A short term may match most rows."""
    view_requests = lookups.filter(F.col("kind") == VIEW_SUBSCRIPTION).withColumn(
        "id", F.col("term").try_cast("bigint")
    )
    matches = search.find_matching_subscriptions(subscriptions, lookups).unionByName(
        view_requests.join(subscriptions, "id")
    )
    formatted = _format_subscriptions(
        matches, orders, labels.SUBSCRIPTION_CARD_LABELS, "kind", "term"
    )
    return add_row_numbers_per_key(
        formatted, ["kind", "term"], [F.desc("record_id")], "result_rank"
    )


def get_order_results(orders: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the latest matching orders for each lookup."""
    return _format_orders(
        search.find_latest_matching_orders(_rename_order_columns(orders), lookups),
        "kind",
        "term",
        "result_rank",
    )


def compute_dashboard_metrics(
    subscriptions: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Compute the count and total value of all, active and on-hold subscriptions, and of this month's orders."""
    status = F.col("status")
    metric_inputs = {
        "subscriptions": subscriptions,
        "active_subscriptions": subscriptions.filter(status == "active"),
        "on_hold_subscriptions": subscriptions.filter(status == "on-hold"),
        "orders_this_month": orders.filter(
            trunc_to_month("created_date") == today.replace(day=1)
        ),
    }
    metrics = (
        df.agg(F.lit(name), F.count("*"), sum_money("total"))
        for name, df in metric_inputs.items()
    )
    return reduce(DataFrame.union, metrics).toDF(*HOME_FIGURES.schema.names)


def answer_lookups(run: Run, landing: Landing, since: datetime | None = None) -> Change:
    """Run staff search and view requests against the serving tables, writing unmatched ones to `empty_lookups`."""
    subscriptions = run.read(SERVING_SUBSCRIPTIONS)
    orders = run.read(SERVING_ORDERS)
    lookups = stage(get_distinct_lookups(landing.events("service_requests", since)))
    subscription_results, order_results = run.together(
        lambda: get_subscription_results(subscriptions, orders, lookups),
        lambda: get_order_results(orders, lookups),
    )
    write_result = run.replace(
        LOOKUP_RESULTS,
        subscription_results.unionByName(order_results, allowMissingColumns=True),
    )
    matched_lookups = write_result.written.rows().filter(F.col("result_rank") == 1)
    run.replace(
        EMPTY_LOOKUPS, lookups.join(matched_lookups, ["kind", "term"], "left_anti")
    )
    return write_result


def fill_home_screen(run: Run, today: date, page: int = 1) -> None:
    """Write the dashboard metrics and one 20-row page each of subscriptions and orders from the serving tables."""
    subscriptions = run.read(SERVING_SUBSCRIPTIONS)
    orders = run.read(SERVING_ORDERS)

    def write_subscriptions() -> None:
        page_rows = get_page(subscriptions, [F.desc("id")], page, PAGE_SIZE)
        run.replace(
            SUBSCRIPTION_PAGE,
            _format_subscriptions(page_rows, orders, labels.SUBSCRIPTION_LIST_LABELS),
        )

    def write_orders() -> None:
        page_rows = get_page(
            _rename_order_columns(orders),
            newest_first("date_created", "order_id"),
            page,
            PAGE_SIZE,
        )
        run.replace(ORDER_PAGE, _format_orders(page_rows, "date_created"))

    metrics = compute_dashboard_metrics(subscriptions, orders, today)
    run.together(
        write_subscriptions, write_orders, lambda: run.replace(HOME_FIGURES, metrics)
    )
