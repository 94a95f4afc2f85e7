"""Full refresh of nine relational tables from a single pull of shop documents and stock responses."""

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import first_non_empty, null_if_zero, fill_null
from tillworks.functions.numbers import parse_amount_or_zero
from tillworks.functions.text import email_key, non_blank, trim
from tillworks.functions.times import timestamp_literal, time
from tillworks.operators.projection import explode_lines
from tillworks.operators.ranking import first_per_key
from tillworks.operators.rejects import flag_missing_values
from tillworks.operators.staging import stage
from tillworks.plans.pulls import (
    read_latest_documents,
    read_fetches,
    read_recent_orders,
)
from tillworks.plans.relational import flatten, tables
from tillworks.plans.relational.stock import STOCK_DAYS, refresh_stock
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change
from tillworks.sources.landing import Landing

ORDER_DAYS = 30
STEPS = (
    "customers",
    "products",
    "stock",
    "subscriptions",
    "subscription_items",
    "subscription_shipping",
    "orders",
)

_UNUSED_FIELDS = (
    "customer_note",
    "customer_user_agent",
    "payment_url",
    "coupon_lines",
    "meta_data",
)


def build_customer_rows(fetches: DataFrame) -> DataFrame:
    """Build one row per customer or subscriber.

    Deduplicate by ID, preferring a non-null email, then the customer role, then the earliest fetch.
    """
    accounts = fetches.filter(F.col("role").isin("customer", "subscriber")).withColumn(
        "email", email_key("email")
    )
    order_by = [F.isnull("email"), F.col("role") != "customer", "fetch_id"]
    df = first_per_key(accounts, ["id"], order_by).select(
        F.col("id").alias("customer_id"),
        "email",
        non_blank("first_name").alias("first_name"),
        non_blank("last_name").alias("last_name"),
        non_blank("billing.phone").alias("phone"),
        non_blank("billing.company").alias("company"),
        time("date_created").alias("date_registered"),
    )
    return flag_missing_values(df, "email")


def build_product_rows(products: DataFrame) -> DataFrame:
    """Build one row per product. The status defaults to "publish" and the sale price to 0."""
    df = products.select(
        *flatten.product_columns(non_blank),
        fill_null(non_blank("status"), "publish").alias("status"),
        parse_amount_or_zero("sale_price").alias("sale_price"),
    )
    return flag_missing_values(df, "name")


def subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """Build one row per subscription, including subscriptions with no dates."""
    date_columns = (
        time(first_non_empty(*fields)).alias(name)
        for name, fields in flatten.SCHEDULE_FIELDS.items()
    )
    return subscriptions.select(*flatten.subscription_columns(non_blank), *date_columns)


def subscription_item_rows(subscriptions: DataFrame) -> DataFrame:
    tax_columns = [
        non_blank("line.tax_class").alias("tax_class"),
        fill_null("line.taxes", "[]").alias("line_tax_data"),
    ]
    line_items = flatten.explode_product_lines(subscriptions, "tax_class", "taxes")
    return _build_item_rows(
        line_items, "subscription_id", "subscription_item_id", *tax_columns
    )


def subscription_shipping_rows(subscriptions: DataFrame) -> DataFrame:
    return _build_shipping_rows(
        subscriptions, "subscription_id", "subscription_shipping_id"
    )


def build_order_rows(orders: DataFrame) -> DataFrame:
    return orders.select(*flatten.order_columns(non_blank))


def build_order_item_rows(orders: DataFrame) -> DataFrame:
    return _build_item_rows(
        flatten.explode_product_lines(orders), "order_id", "order_item_id"
    )


def build_order_shipping_rows(orders: DataFrame) -> DataFrame:
    return _build_shipping_rows(orders, "order_id", "shipping_item_id")


def _build_item_rows(
    line_items: DataFrame, parent_key: str, line_key: str, *extra_columns: Column
) -> DataFrame:
    df = line_items.select(
        F.col("id").alias(parent_key),
        null_if_zero("line.id").alias(line_key),
        fill_null(trim("line.name"), "").alias("item_name"),
        fill_null(null_if_zero("line.quantity"), 1).alias("quantity"),
        *flatten.line_product_columns(non_blank),
        *flatten.line_columns(),
        *extra_columns,
    )
    return flag_missing_values(df, line_key)


def _build_shipping_rows(
    documents: DataFrame, parent_key: str, line_key: str
) -> DataFrame:
    df = explode_lines(documents, "shipping_lines").select(
        F.col("id").alias(parent_key),
        null_if_zero("line.id").alias(line_key),
        fill_null(trim("line.method_title"), "").alias("shipping_method"),
        *flatten.shipping_line_columns(),
    )
    return flag_missing_values(df, line_key)


def refresh_customers(run: Run, pull: Landing) -> Change:
    """Overwrite the customers table with the pull's customers and subscribers."""
    return run.replace(
        tables.CUSTOMERS, build_customer_rows(read_fetches(run, pull, "customer_docs"))
    )


def refresh_products(run: Run, pull: Landing) -> Change:
    """Overwrite the products table with the pull's products, rejecting those without a name."""
    return run.replace(
        tables.PRODUCTS,
        build_product_rows(read_latest_documents(run, pull, "product_docs")),
    )


def refresh_subscriptions(run: Run, pull: Landing) -> Change:
    """Overwrite the subscriptions table with the pull's subscriptions."""
    return run.replace(
        tables.SUBSCRIPTIONS,
        subscription_rows(read_latest_documents(run, pull, "subscription_docs")),
    )


def refresh_subscription_items(run: Run, pull: Landing) -> Change:
    """Overwrite the subscription items table with the line items of the pull's subscriptions."""
    return run.replace(
        tables.SUBSCRIPTION_ITEMS,
        subscription_item_rows(read_latest_documents(run, pull, "subscription_docs")),
    )


def refresh_subscription_shipping(run: Run, pull: Landing) -> Change:
    """Overwrite the subscription shipping table with the shipping lines of the pull's subscriptions."""
    subscriptions = read_latest_documents(run, pull, "subscription_docs")
    return run.replace(
        tables.SUBSCRIPTION_SHIPPING, subscription_shipping_rows(subscriptions)
    )


def refresh_orders(
    run: Run,
    pull: Landing,
    as_of: datetime | None = None,
    days: int = ORDER_DAYS,
    drop_vanished: bool = False,
) -> Change:
    """Upsert orders created in the last `days` days, or all orders in the pull if `as_of` is None.

    With `drop_vanished`, existing orders in the lookback window that are missing from the pull are deleted.
    A pull with no recent orders is treated as a failed extract and deletes nothing.
    """
    window = (
        F.col("order_date") >= timestamp_literal(as_of - timedelta(days=days))
        if as_of and drop_vanished
        else None
    )
    return run.merge(
        tables.ORDERS,
        build_order_rows(read_recent_orders(run, pull, as_of, days)),
        window,
    )


def refresh_order_items(
    run: Run, pull: Landing, as_of: datetime | None = None, days: int = ORDER_DAYS
) -> Change:
    """Replace all line items of recent orders, so that items removed in the shop are also deleted here."""
    return _replace_items(run, read_recent_orders(run, pull, as_of, days))


def refresh_order_shipping(
    run: Run, pull: Landing, as_of: datetime | None = None, days: int = ORDER_DAYS
) -> Change:
    """Replace all shipping lines of recent orders."""
    return _replace_shipping(run, read_recent_orders(run, pull, as_of, days))


def _replace_items(run: Run, orders: DataFrame) -> Change:
    return run.replace_children(
        tables.ORDER_ITEMS,
        build_order_item_rows(orders),
        orders.selectExpr("id AS order_id"),
    )


def _replace_shipping(run: Run, orders: DataFrame) -> Change:
    return run.replace_children(
        tables.ORDER_SHIPPING,
        build_order_shipping_rows(orders),
        orders.selectExpr("id AS order_id"),
    )


def _refresh_orders_with_lines(
    run: Run, pull: Landing, as_of: datetime | None, days: int
) -> None:
    """Stage the recent orders once and refresh all three order tables from them."""
    recent_orders = read_recent_orders(run, pull, as_of, days)
    orders = stage(
        recent_orders.drop(*_UNUSED_FIELDS).withColumn(
            "line_items", flatten.line_fields()
        )
    )
    run.together(
        lambda: run.merge(tables.ORDERS, build_order_rows(orders)),
        lambda: _replace_items(run, orders),
        lambda: _replace_shipping(run, orders),
    )


def _refresh_subscriptions_with_lines(
    run: Run, pull: Landing, skip: Collection[str]
) -> None:
    """Stage the latest subscriptions once and refresh each subscription table not listed in `skip`."""
    row_builders = {
        tables.SUBSCRIPTIONS: subscription_rows,
        tables.SUBSCRIPTION_ITEMS: subscription_item_rows,
        tables.SUBSCRIPTION_SHIPPING: subscription_shipping_rows,
    }
    if target_tables := [table for table in row_builders if table.name not in skip]:
        pruned_columns = {
            "billing": F.struct("billing.email"),
            "line_items": flatten.line_fields("tax_class", "taxes"),
        }
        documents = read_latest_documents(run, pull, "subscription_docs").drop(
            *_UNUSED_FIELDS, "shipping"
        )
        subscriptions = stage(documents.withColumns(pruned_columns))
        run.together(
            *(
                partial(run.replace, table, row_builders[table](subscriptions))
                for table in target_tables
            )
        )


def refresh_warehouse(
    run: Run,
    pull: Landing,
    as_of: datetime | None = None,
    skip: Collection[str] = (),
    order_days: int = ORDER_DAYS,
    stock_days: int = STOCK_DAYS,
) -> None:
    """Refresh all nine tables, omitting any `STEPS` listed in `skip`. If `as_of` is None, load the full history.

    The refresh is atomic: if any table fails, the run aborts and readers still see the previous version of all nine.
    """
    if unknown_steps := set(skip) - set(STEPS):
        raise ValueError(f"Cannot skip {sorted(unknown_steps)}; the steps are {STEPS}")
    tasks = {
        "orders": lambda: _refresh_orders_with_lines(run, pull, as_of, order_days),
        "stock": lambda: refresh_stock(run, pull, as_of, stock_days),
        "customers": lambda: refresh_customers(run, pull),
        "products": lambda: refresh_products(run, pull),
        "all_subscription_tables": lambda: _refresh_subscriptions_with_lines(
            run, pull, skip
        ),
    }
    run.together(*(task for step, task in tasks.items() if step not in skip))
