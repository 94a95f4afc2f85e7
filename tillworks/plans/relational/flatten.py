"""Column expressions for flattening documents, shared by the refresh and upsert jobs.

`read_text` controls how a job reads string fields: the refresh trims them, while the upserts leave them unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.addresses import address_columns
from tillworks.functions.lists import select_struct_fields
from tillworks.functions.nulls import non_empty, null_if_zero, fill_null
from tillworks.functions.numbers import parse_amount_or_zero
from tillworks.functions.times import time
from tillworks.operators.projection import explode_lines
from tillworks.plans.relational.tables import BILLING_FIELDS, SHIPPING_FIELDS

TextRule = Callable[[str], Column]

# Source fields for each subscription date column, in priority order.
SCHEDULE_FIELDS = {
    "start_date": ("date_created_gmt", "start_date_gmt"),
    "next_payment_date": ("next_payment_date_gmt", "next_payment_gmt"),
    "end_date": ("end_date_gmt", "date_completed_gmt"),
}

_LINE_AMOUNTS = ("subtotal", "subtotal_tax", "total", "total_tax")


def order_columns(read_text: TextRule) -> list[Column]:
    """Return the 34 columns of a flattened order."""
    return [
        F.col("id").alias("order_id"),
        time("date_created").alias("order_date"),
        time("date_modified").alias("order_modified"),
        fill_null(non_empty(read_text("status")), "unknown").alias("order_status"),
        null_if_zero("customer_id").alias("customer_id"),
        read_text("order_key").alias("order_key"),
        read_text("number").alias("order_number"),
        fill_null(non_empty(read_text("currency")), "EUR").alias("currency"),
        read_text("payment_method").alias("payment_method"),
        parse_amount_or_zero("total").alias("order_total"),
        parse_amount_or_zero("total_tax").alias("order_tax"),
        parse_amount_or_zero("shipping_total").alias("order_shipping"),
        parse_amount_or_zero("shipping_tax").alias("order_shipping_tax"),
        time("date_completed").alias("date_completed"),
        time("date_paid").alias("date_paid"),
        read_text("created_via").alias("created_via"),
        *address_columns("billing", BILLING_FIELDS, read_text),
        *address_columns("shipping", SHIPPING_FIELDS, read_text),
    ]


def product_columns(read_text: TextRule) -> list[Column]:
    """Return the product columns, excluding status and sale price, whose defaults differ by job."""
    return [
        F.col("id").alias("product_id"),
        read_text("name").alias("name"),
        read_text("sku").alias("sku"),
        parse_amount_or_zero("regular_price").alias("regular_price"),
        read_text("tax_class").alias("tax_class"),
        time("date_created").alias("created_date"),
        time("date_modified").alias("modified_date"),
        read_text("type").alias("product_type"),
    ]


def subscription_columns(read_text: TextRule) -> list[Column]:
    """Return the subscription columns, excluding the three dates in `SCHEDULE_FIELDS`."""
    return [
        F.col("id").alias("subscription_id"),
        fill_null(read_text("status"), "unknown").alias("status"),
        null_if_zero("customer_id").alias("customer_id"),
        non_empty("billing.email").alias("billing_email"),
        fill_null("billing_interval", 0).alias("billing_interval"),
        fill_null(read_text("billing_period"), "month").alias("billing_period"),
    ]


def line_fields(*extra_fields: str) -> Column:
    """Prune the `line_items` structs to the fields shared by all line item tables, plus `extra_fields`."""
    fields = (
        "id",
        "name",
        "product_id",
        "variation_id",
        "sku",
        "quantity",
        *_LINE_AMOUNTS,
        *extra_fields,
    )
    return select_struct_fields("line_items", *fields)


def explode_product_lines(documents: DataFrame, *extra_fields: str) -> DataFrame:
    """Explode `line_items` into one row per item, held in the `line` struct."""
    return explode_lines(documents, line_fields(*extra_fields))


def line_columns() -> list[Column]:
    """Return the position, item type and four amount columns for the line item in `line`."""
    return [
        F.col("line_no"),
        F.lit("line_item").alias("item_type"),
        *(
            parse_amount_or_zero(f"line.{name}").alias(f"line_{name}")
            for name in _LINE_AMOUNTS
        ),
    ]


def line_product_columns(read_text: TextRule) -> list[Column]:
    """Return the product ID, variation ID and SKU columns for the line item in `line`."""
    return [
        null_if_zero("line.product_id").alias("product_id"),
        null_if_zero("line.variation_id").alias("variation_id"),
        read_text("line.sku").alias("sku"),
    ]


def shipping_line_columns() -> list[Column]:
    """Return the position, cost and tax columns for the shipping line in `line`."""
    return [
        F.col("line_no"),
        parse_amount_or_zero("line.total").alias("shipping_cost"),
        parse_amount_or_zero("line.total_tax").alias("shipping_tax"),
    ]
