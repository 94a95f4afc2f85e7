"""Single-table upserts. Unlike the refresh job, they never delete rows and they preserve source text as is."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.nulls import (
    first_non_empty,
    non_empty,
    null_if_zero,
    fill_null,
)
from tillworks.functions.numbers import amount
from tillworks.functions.text import email_key
from tillworks.functions.times import time
from tillworks.operators.projection import explode_lines
from tillworks.operators.ranking import first_per_key
from tillworks.operators.rejects import (
    REASONS_COLUMN,
    is_accepted,
    build_reject_reasons,
    flag_missing_values,
)
from tillworks.plans.pulls import read_latest_documents, read_recent_orders
from tillworks.plans.relational import flatten, tables
from tillworks.plans.relational.validation import (
    line_reject_reasons,
    shipping_line_reject_reasons,
)
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change
from tillworks.sources.landing import Landing

ORDER_DAYS = 60

# Fallback fields for each subscription date, used when its primary fields are missing or unparseable.
FALLBACK_SCHEDULE_FIELDS = {
    "start_date": ("date_created", "start_date"),
    "next_payment_date": ("next_payment_date", "next_payment_gmt"),
    "end_date": ("end_date", "date_completed"),
}


def build_customer_rows(accounts: DataFrame) -> DataFrame:
    """Return one row per account with the customer role. Multiple accounts may share an email address."""
    date_fields = (
        "date_created",
        "date_modified",
        "last_order_date",
        "date_last_active",
    )
    rows = accounts.filter(F.col("role") == "customer").select(
        "fetch_id",
        F.col("id").alias("customer_id"),
        email_key("email").alias("email"),
        first_non_empty("first_name", "billing.first_name").alias("first_name"),
        first_non_empty("last_name", "billing.last_name").alias("last_name"),
        non_empty("billing.phone").alias("phone"),
        non_empty("billing.company").alias("company"),
        F.coalesce(*map(time, date_fields)).alias("date_registered"),
    )
    return flag_missing_values(rows, "email", "date_registered")


def build_buyer_rows(orders: DataFrame) -> DataFrame:
    """Derive a customer row from each order's billing address."""
    rows = orders.select(
        F.col("id").alias("order_id"),
        null_if_zero("customer_id").alias("customer_id"),
        email_key("billing.email").alias("email"),
        *(
            non_empty(f"billing.{field}").alias(field)
            for field in ("first_name", "last_name", "phone", "company")
        ),
        F.coalesce(time("date_created"), time("date_modified")).alias(
            "date_registered"
        ),
    )
    return flag_missing_values(rows, "email", "date_registered")


def build_product_rows(products: DataFrame) -> DataFrame:
    """Return one row per product. A missing or unparseable sale price becomes null."""
    rows = products.select(
        *flatten.product_columns(non_empty),
        fill_null(non_empty("status"), "unknown").alias("status"),
        amount("sale_price").alias("sale_price"),
    )
    return flag_missing_values(rows, "name", "created_date", "modified_date")


def schedule_date(name: str) -> Column:
    """Parse a subscription date from its GMT fields, falling back to its legacy fields."""
    field_groups = flatten.SCHEDULE_FIELDS[name], FALLBACK_SCHEDULE_FIELDS[name]
    return F.coalesce(
        *(time(first_non_empty(*fields)) for fields in field_groups)
    ).alias(name)


def build_subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription, flagging rows without a start date."""
    date_columns = map(schedule_date, flatten.SCHEDULE_FIELDS)
    return flag_missing_values(
        subscriptions.select(*flatten.subscription_columns(non_empty), *date_columns),
        "start_date",
    )


def build_subscription_item_rows(subscriptions: DataFrame) -> DataFrame:
    """Return one row per product line. Line ids may be duplicated within or across subscriptions."""
    rows = flatten.explode_product_lines(subscriptions, "tax_class", "taxes").select(
        "fetch_id",
        F.col("id").alias("subscription_id"),
        null_if_zero("line.id").alias("subscription_item_id"),
        F.col("line.name").alias("item_name"),
        "line.product_id",
        fill_null("line.variation_id", 0).alias("variation_id"),
        "line.sku",
        fill_null("line.quantity", 1).alias("quantity"),
        "line.tax_class",
        fill_null("line.taxes", "[]").alias("line_tax_data"),
        *flatten.line_columns(),
    )
    return flag_missing_values(rows, "subscription_item_id")


def build_order_rows(orders: DataFrame) -> DataFrame:
    """Return one row per order, flagging rows with a missing created or modified date."""
    return flag_missing_values(
        orders.select(*flatten.order_columns(F.col)), "order_date", "order_modified"
    )


def build_order_item_rows(orders: DataFrame) -> DataFrame:
    """Return one row per product line. A valid line requires an id, a name and a positive quantity."""
    rows = flatten.explode_product_lines(orders, "tax_class").select(
        F.col("id").alias("order_id"),
        F.col("line.id").alias("order_item_id"),
        F.col("line.name").alias("item_name"),
        "line.quantity",
        non_empty("line.tax_class").alias("tax_class"),
        *flatten.line_product_columns(non_empty),
        *flatten.line_columns(),
        line_reject_reasons(),
    )
    return _flag_superseded_lines(rows, tables.ORDER_ITEMS.key)


def build_order_shipping_rows(orders: DataFrame) -> DataFrame:
    """Return one row per shipping line, named by its method title with the method id as a fallback."""
    rows = explode_lines(orders, "shipping_lines").select(
        F.col("id").alias("order_id"),
        F.col("line.id").alias("shipping_item_id"),
        fill_null(
            first_non_empty("line.method_title", "line.method_id"), "shipping"
        ).alias("shipping_method"),
        *flatten.shipping_line_columns(),
        shipping_line_reject_reasons(),
    )
    return _flag_superseded_lines(rows, tables.ORDER_SHIPPING.key)


def _flag_superseded_lines(lines: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Flag all but the last valid line per order and line id. Each window partition is bounded by one document."""
    last_valid_line_no = F.max(F.when(is_accepted(), F.col("line_no"))).over(
        Window.partitionBy(*key_columns)
    )
    duplicate_reasons = build_reject_reasons(
        {"repeated_id": F.col("line_no") < F.col("_last")}
    )
    return (
        lines.withColumn("_last", last_valid_line_no)
        .withColumn(REASONS_COLUMN, F.coalesce(REASONS_COLUMN, duplicate_reasons))
        .drop("_last")
    )


def _read_changed_orders(
    run: Run, pull: Landing, as_of: datetime | None, days: int
) -> DataFrame:
    return read_recent_orders(
        run, pull, as_of, days, by=("date_created", "date_modified")
    )


def upsert_customers(run: Run, pull: Landing) -> Change:
    """Upsert customers by email, keeping the most recently fetched account for each address."""
    valid_rows = run.screen(
        tables.CUSTOMERS,
        build_customer_rows(read_latest_documents(run, pull, "customer_docs")),
    )
    return run.merge(
        tables.CUSTOMERS, first_per_key(valid_rows, ["email"], [F.desc("fetch_id")])
    )


def upsert_customers_from_orders(run: Run, pull: Landing) -> Change:
    """Upsert customers from the earliest order per email. Use when the shop's customer list is unavailable."""
    valid_rows = run.screen(
        tables.CUSTOMERS,
        build_buyer_rows(read_latest_documents(run, pull, "order_docs")),
    )
    return run.merge(
        tables.CUSTOMERS,
        first_per_key(valid_rows, ["email"], ["date_registered", "order_id"]),
    )


def upsert_products(run: Run, pull: Landing) -> Change:
    """Upsert products that have a name, a created date and a modified date."""
    return run.merge(
        tables.PRODUCTS,
        build_product_rows(read_latest_documents(run, pull, "product_docs")),
    )


def upsert_subscriptions(run: Run, pull: Landing) -> Change:
    """Upsert subscriptions that have a start date in a primary or fallback field."""
    return run.merge(
        tables.SUBSCRIPTIONS,
        build_subscription_rows(read_latest_documents(run, pull, "subscription_docs")),
    )


def upsert_subscription_items(
    run: Run, pull: Landing, known_only: bool = False
) -> Change:
    """Upsert subscription lines by line id.

    With `known_only`, process only subscriptions that already have a line in the target table, and write any
    that are missing from the pull to `unanswered_subscriptions`.
    """
    subscriptions = read_latest_documents(run, pull, "subscription_docs")
    if known_only:
        known_ids = (
            run.read(tables.SUBSCRIPTION_ITEMS)
            .selectExpr("subscription_id AS id")
            .distinct()
        )
        missing_ids = known_ids.join(subscriptions, "id", "left_anti").selectExpr(
            "id AS subscription_id"
        )
        run.replace(tables.UNANSWERED_SUBSCRIPTIONS, missing_ids)
        subscriptions = subscriptions.join(known_ids, "id", "left_semi")
    valid_rows = run.screen(
        tables.SUBSCRIPTION_ITEMS, build_subscription_item_rows(subscriptions)
    )
    latest_rows = first_per_key(
        valid_rows,
        tables.SUBSCRIPTION_ITEMS.key,
        [F.desc("fetch_id"), F.desc("line_no")],
    )
    return run.merge(tables.SUBSCRIPTION_ITEMS, latest_rows)


def upsert_orders(
    run: Run, pull: Landing, as_of: datetime | None = None, days: int = ORDER_DAYS
) -> Change:
    """Upsert orders both created and modified in the last `days` days, or all pulled orders if `as_of` is None."""
    return run.merge(
        tables.ORDERS, build_order_rows(_read_changed_orders(run, pull, as_of, days))
    )


def upsert_order_items(
    run: Run, pull: Landing, as_of: datetime | None = None, days: int = ORDER_DAYS
) -> Change:
    """Upsert product lines for orders in the lookback window. Lines removed from an order are not deleted."""
    return run.merge(
        tables.ORDER_ITEMS,
        build_order_item_rows(_read_changed_orders(run, pull, as_of, days)),
    )


def upsert_order_shipping(
    run: Run, pull: Landing, as_of: datetime | None = None, days: int = ORDER_DAYS
) -> Change:
    """Upsert shipping lines for orders in the lookback window. Lines removed from an order are not deleted."""
    return run.merge(
        tables.ORDER_SHIPPING,
        build_order_shipping_rows(_read_changed_orders(run, pull, as_of, days)),
    )
