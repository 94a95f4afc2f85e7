"""Relational table definitions shared by the CSV load, refresh and upsert jobs.

`record_id` identifies the source CSV record and is null for rows loaded from documents. `line_no` is a line's
position in its source document and is null for rows loaded from CSV exports.
"""

from tillworks.sinks.tables import (
    Table,
    partition_by_hash,
    partition_by_id_range,
    partition_by_month,
)
from tillworks.sources.provider import STOCK_MEASURES

SHIPPING_FIELDS = (
    "first_name",
    "last_name",
    "company",
    "address_1",
    "address_2",
    "city",
    "postcode",
    "country",
)
BILLING_FIELDS = (*SHIPPING_FIELDS, "email", "phone")

_LINE_COLUMNS = """item_type string, item_name string, product_id bigint, variation_id bigint, sku string,
    quantity bigint, line_subtotal decimal(18,2), line_subtotal_tax decimal(18,2), line_total decimal(18,2),
    line_total_tax decimal(18,2), tax_class string"""
_SHIPPING_COLUMNS = (
    "shipping_method string, shipping_cost decimal(18,2), shipping_tax decimal(18,2)"
)

CUSTOMERS = Table(
    "customers",
    """record_id bigint, customer_id bigint, email string, first_name string, last_name string, phone string,
    company string, date_registered timestamp_ntz""",
    key=("email",),
    partition_by=partition_by_hash("email", 16),
)
PRODUCTS = Table(
    "products",
    """record_id bigint, product_id bigint, name string, status string, sku string, regular_price decimal(18,2),
    sale_price decimal(18,2), tax_class string, created_date timestamp_ntz, modified_date timestamp_ntz,
    product_type string, product_type_taxonomy_id bigint""",
    key=("product_id",),
)
STOCK = Table(
    "stock",
    """sku string, stock_date date, product_name string, product_id bigint, stock_quantity bigint,
    reserved_quantity bigint, available_quantity bigint, location_code string, location_name string,
    warehouse_code string""",
    key=("sku", "stock_date"),
    partition_by=partition_by_month("stock_date"),
)
DAILY_STOCK = Table(
    "daily_stock",
    f"""sku string, stock_date date, product_name string, standardised_product string, product_id bigint,
    {", ".join(f"{column} bigint" for column in STOCK_MEASURES.values())}""",
    key=("sku", "stock_date"),
    partition_by=partition_by_month("stock_date"),
)
SUBSCRIPTIONS = Table(
    "subscriptions",
    """record_id bigint, subscription_id bigint, status string, customer_id bigint, billing_email string,
    billing_interval bigint, billing_period string, start_date timestamp_ntz, next_payment_date timestamp_ntz,
    end_date timestamp_ntz""",
    key=("subscription_id",),
    partition_by=partition_by_id_range("subscription_id"),
)
SUBSCRIPTION_ITEMS = Table(
    "subscription_items",
    f"""record_id bigint, subscription_id bigint, line_no int, subscription_item_id bigint, {_LINE_COLUMNS},
    line_tax_data string""",
    key=("subscription_item_id",),
    partition_by=partition_by_id_range("subscription_item_id"),
)
SUBSCRIPTION_SHIPPING = Table(
    "subscription_shipping",
    f"record_id bigint, subscription_id bigint, line_no int, subscription_shipping_id bigint, {_SHIPPING_COLUMNS}",
    key=("subscription_shipping_id",),
)
UNANSWERED_SUBSCRIPTIONS = Table("unanswered_subscriptions", "subscription_id bigint")
ORDERS = Table(
    "orders",
    f"""record_id bigint, order_id bigint, order_date timestamp_ntz, order_modified timestamp_ntz,
    order_status string, customer_id bigint, order_key string, order_number string, currency string,
    payment_method string, order_total decimal(18,2), order_tax decimal(18,2), order_shipping decimal(18,2),
    order_shipping_tax decimal(18,2), date_completed timestamp_ntz, date_paid timestamp_ntz, created_via string,
    {", ".join(f"billing_{field} string" for field in BILLING_FIELDS)},
    {", ".join(f"shipping_{field} string" for field in SHIPPING_FIELDS)}""",
    key=("order_id",),
    partition_by=partition_by_id_range("order_id"),
)
ORDER_ITEMS = Table(
    "order_items",
    f"record_id bigint, order_id bigint, line_no int, order_item_id bigint, {_LINE_COLUMNS}",
    key=("order_id", "order_item_id"),
    partition_by=partition_by_id_range("order_id"),
)
ORDER_SHIPPING = Table(
    "order_shipping",
    f"record_id bigint, order_id bigint, line_no int, shipping_item_id bigint, {_SHIPPING_COLUMNS}",
    key=("order_id", "shipping_item_id"),
    partition_by=partition_by_id_range("order_id"),
)
