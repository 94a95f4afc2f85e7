"""Wide table definitions and the transforms that flatten documents into them. Source text is preserved as is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.functions.addresses import address_columns
from tillworks.functions.lists import transform_or_empty
from tillworks.functions.nulls import empty_if_null
from tillworks.functions.numbers import amount, unit_price
from tillworks.functions.times import time
from tillworks.sinks.tables import Table, partition_by_id_range

LINE_FIELDS = ("id", "name", "quantity", "subtotal", "total", "product_id")
"""Order line item fields stored in the wide table."""

_SHIPPING_FIELDS = (
    "first_name",
    "last_name",
    "company",
    "address_1",
    "address_2",
    "city",
    "postcode",
    "country",
    "state",
)
_BILLING_FIELDS = (*_SHIPPING_FIELDS, "email")

_COMMON_DDL = f"""status string, currency string, total decimal(18,2), discount_total decimal(18,2),
    shipping_total decimal(18,2), customer_id bigint, date_created timestamp_ntz, date_modified timestamp_ntz,
    date_completed timestamp_ntz, date_paid timestamp_ntz, payment_method string, payment_method_title string,
    transaction_id string, cart_hash string, customer_ip_address string, customer_user_agent string,
    created_via string, customer_note string,
    {", ".join(f"billing_{field} string" for field in _BILLING_FIELDS)},
    {", ".join(f"shipping_{field} string" for field in _SHIPPING_FIELDS)}"""

WIDE_ORDERS = Table(
    "wide_orders",
    f"""order_id bigint, order_number string, order_key string, payment_url string, currency_symbol string,
    {_COMMON_DDL}, lineitems_id array<bigint>, lineitems_product_name array<string>, lineitems_quantity array<bigint>,
    lineitems_subtotal array<decimal(18,2)>, lineitems_total array<decimal(18,2)>,
    lineitems_product_id array<bigint>, discount_code array<string>, discount_per_code array<decimal(18,2)>""",
    key=("order_id",),
    partition_by=partition_by_id_range("order_id"),
)
FETCHED_ORDERS = WIDE_ORDERS.with_columns("fetch_id bigint")
"""Wide orders plus each row's source `fetch_id`. All writers store it so older fetches cannot overwrite newer rows."""

WIDE_SUBSCRIPTIONS = Table(
    "wide_subscriptions",
    f"""subscription_id bigint, parent_id bigint, number string, {_COMMON_DDL}, lineitems_quantity array<bigint>,
    lineitems_subtotal array<decimal(18,2)>, lineitems_total array<decimal(18,2)>,
    lineitems_price array<decimal(18,6)>, lineitems_product_id array<bigint>, billing_period string,
    billing_interval bigint, start_date timestamp_ntz, next_payment_date timestamp_ntz, end_date timestamp_ntz""",
    key=("subscription_id",),
    partition_by=partition_by_id_range("subscription_id"),
)


def _common_columns() -> list[ColumnOrName]:
    return [
        "status",
        "currency",
        *(
            amount(name).alias(name)
            for name in ("total", "discount_total", "shipping_total")
        ),
        "customer_id",
        *(
            time(name).alias(name)
            for name in ("date_created", "date_modified", "date_completed", "date_paid")
        ),
        "payment_method",
        "payment_method_title",
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit("").alias("cart_hash"),
        "customer_ip_address",
        "customer_user_agent",
        "created_via",
        "customer_note",
        *address_columns("billing", _BILLING_FIELDS),
        *address_columns("shipping", _SHIPPING_FIELDS),
        empty_if_null("line_items.quantity").alias("lineitems_quantity"),
        transform_or_empty("line_items.subtotal", amount).alias("lineitems_subtotal"),
        transform_or_empty("line_items.total", amount).alias("lineitems_total"),
        empty_if_null("line_items.product_id").alias("lineitems_product_id"),
    ]


def build_wide_orders(orders: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Flatten order documents into wide rows. Null elements are preserved so the line item arrays stay aligned."""
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("number").alias("order_number"),
        "order_key",
        "payment_url",
        "currency_symbol",
        *_common_columns(),
        empty_if_null("line_items.id").alias("lineitems_id"),
        empty_if_null("line_items.name").alias("lineitems_product_name"),
        empty_if_null("coupon_lines.code").alias("discount_code"),
        transform_or_empty("coupon_lines.discount", amount).alias("discount_per_code"),
        *extra_columns,
    )


def build_wide_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Flatten subscription documents into wide rows, with schedule timestamps in GMT."""
    return subscriptions.select(
        F.col("id").alias("subscription_id"),
        "parent_id",
        "number",
        *_common_columns(),
        transform_or_empty("line_items.price", unit_price).alias("lineitems_price"),
        "billing_period",
        "billing_interval",
        *(
            time(f"{name}_gmt").alias(name)
            for name in ("start_date", "next_payment_date", "end_date")
        ),
    )
