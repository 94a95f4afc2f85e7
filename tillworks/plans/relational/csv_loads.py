"""Load the shop database's CSV exports into the relational tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.encodings import parse_csv_fields
from tillworks.functions.nulls import null_if_zero, fill_null, empty_if_null
from tillworks.functions.numbers import amount, identifier, integer
from tillworks.functions.text import exported_text, non_blank, phone_number, translate
from tillworks.functions.times import time, time_or_epoch
from tillworks.operators.rejects import build_reject_reasons
from tillworks.plans.relational import tables
from tillworks.plans.service.replica import DUMP_EXPORT, DUMP_HEADERS
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change, Table
from tillworks.sources.exports import read_export_files, read_export_records
from tillworks.sources.landing import Landing


@dataclass(frozen=True)
class Field:
    """Mapping from a CSV field to a table column. A record is rejected if a `needed` field parses to null."""

    header: str
    column: str
    read: Callable[[str], Column] = exported_text
    default: object = None
    needed: bool = False

    def value(self) -> Column:
        value = self.read(self.header)
        return (
            value if self.default is None else fill_null(value, self.default)
        ).alias(self.column)


@dataclass(frozen=True)
class Export:
    """Target table and field mappings for a CSV export. Every field must appear in the file's header."""

    table: Table
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]


def _positive_integer(text: str) -> Column:
    return null_if_zero(F.greatest(integer(text), F.lit(0)))


def _address_fields(address_type: str, fields: tuple[str, ...]) -> list[Field]:
    columns = [f"{address_type}_{field}" for field in fields]
    return [Field(column.title().replace("_", ""), column) for column in columns]


def _line_amount_fields(default: int | None) -> list[Field]:
    return [
        Field("LineSubtotal", "line_subtotal", amount, default),
        Field("LineSubtotalTax", "line_subtotal_tax", amount, default),
        Field("LineTotal", "line_total", amount, default),
        Field("LineTotalTax", "line_total_tax", amount, default),
    ]


CUSTOMERS = Export(
    tables.CUSTOMERS,
    (
        Field("CustomerID", "customer_id", identifier),
        Field("Email", "email", lambda text: F.lower(exported_text(text)), needed=True),
        Field("FirstName", "first_name"),
        Field("LastName", "last_name"),
        Field("Phone", "phone", phone_number),
        Field("Company", "company"),
        Field("DateRegistered", "date_registered", time, needed=True),
    ),
)
PRODUCTS = Export(
    tables.PRODUCTS,
    (
        Field("ProductID", "product_id", identifier, needed=True),
        Field("Name", "name", non_blank, needed=True),
        Field("Status", "status", non_blank, "unknown"),
        Field("SKU", "sku"),
        Field("RegularPrice", "regular_price", amount, 0),
        Field("SalePrice", "sale_price", amount),
        Field("TaxClass", "tax_class"),
        Field("CreatedDate", "created_date", time, needed=True),
        Field("ModifiedDate", "modified_date", time, needed=True),
        Field("ProductType", "product_type"),
        Field("ProductTypeTaxonomyID", "product_type_taxonomy_id", identifier),
    ),
)
ORDERS = Export(
    tables.ORDERS,
    (
        Field("OrderID", "order_id", identifier, needed=True),
        Field("OrderDate", "order_date", time_or_epoch, needed=True),
        Field("OrderModified", "order_modified", time_or_epoch, needed=True),
        Field("OrderStatus", "order_status", non_blank, "unknown"),
        Field("CustomerUserID", "customer_id", identifier),
        Field("OrderKey", "order_key"),
        Field("Currency", "currency", non_blank, "EUR"),
        Field("PaymentMethod", "payment_method"),
        Field("OrderTotal", "order_total", amount, 0),
        Field("OrderTax", "order_tax", amount, 0),
        Field("OrderShipping", "order_shipping", amount, 0),
        Field("OrderShippingTax", "order_shipping_tax", amount, 0),
        Field("CreatedVia", "created_via"),
        *_address_fields("billing", tables.BILLING_FIELDS),
        *_address_fields("shipping", tables.SHIPPING_FIELDS),
    ),
)
ORDER_ITEMS = Export(
    tables.ORDER_ITEMS,
    (
        Field("OrderItemID", "order_item_id", identifier, needed=True),
        Field("OrderID", "order_id", identifier, needed=True),
        Field("OrderItemType", "item_type", non_blank, needed=True),
        Field("OrderItemName", "item_name", non_blank, needed=True),
        Field("ProductID", "product_id", identifier),
        Field("VariationID", "variation_id", identifier),
        Field("SKU", "sku"),
        Field("Quantity", "quantity", _positive_integer, needed=True),
        *_line_amount_fields(default=0),
        Field("TaxClass", "tax_class"),
    ),
)
ORDER_SHIPPING = Export(
    tables.ORDER_SHIPPING,
    (
        Field("ShippingItemID", "shipping_item_id", identifier, needed=True),
        Field("OrderID", "order_id", identifier, needed=True),
        Field("ShippingMethod", "shipping_method", non_blank, needed=True),
        Field("ShippingCost", "shipping_cost", amount, 0),
        Field("ShippingTax", "shipping_tax", amount, 0),
    ),
)
SUBSCRIPTIONS = Export(
    tables.SUBSCRIPTIONS,
    (
        Field("SubscriptionID", "subscription_id", identifier, needed=True),
        Field("Status", "status", non_blank, "unknown"),
        Field("CustomerID", "customer_id", identifier),
        Field("BillingEmail", "billing_email"),
        Field("BillingInterval", "billing_interval", integer, 0),
        Field("BillingPeriod", "billing_period", non_blank, "month"),
        Field("StartDate", "start_date", time, needed=True),
        Field("NextPaymentDate", "next_payment_date", time),
        Field("EndDate", "end_date", time),
    ),
)
SUBSCRIPTION_ITEMS = Export(
    tables.SUBSCRIPTION_ITEMS,
    (
        Field("SubscriptionItemID", "subscription_item_id", identifier, needed=True),
        Field("SubscriptionID", "subscription_id", identifier, needed=True),
        Field("SubscriptionItemType", "item_type", non_blank, "line_item"),
        Field("SubscriptionItemName", "item_name", non_blank, ""),
        Field("ProductID", "product_id", integer),
        Field("VariationID", "variation_id", integer),
        Field("ProductSKU", "sku"),
        Field("Quantity", "quantity", lambda text: null_if_zero(integer(text)), 1),
        *_line_amount_fields(default=None),
        Field("TaxClass", "tax_class"),
        Field("LineTaxData", "line_tax_data"),
    ),
)
SUBSCRIPTION_SHIPPING = Export(
    tables.SUBSCRIPTION_SHIPPING,
    (
        Field(
            "SubscriptionShippingID",
            "subscription_shipping_id",
            identifier,
            needed=True,
        ),
        Field("SubscriptionID", "subscription_id", identifier, needed=True),
        Field("ShippingMethodName", "shipping_method", non_blank, ""),
        Field("ShippingCost", "shipping_cost", amount),
        Field("ShippingTax", "shipping_tax", amount),
    ),
)

EXPORTS = {
    export.table.name: export
    for export in (
        CUSTOMERS,
        PRODUCTS,
        ORDERS,
        ORDER_ITEMS,
        ORDER_SHIPPING,
        SUBSCRIPTIONS,
        SUBSCRIPTION_ITEMS,
        SUBSCRIPTION_SHIPPING,
    )
}


def clean_records(records: DataFrame, export: Export) -> DataFrame:
    """Parse raw export fields into typed columns and add reject reasons to invalid records."""
    lineage_columns = [
        column for column in records.columns if column not in export.headers
    ]
    typed_df = records.select(
        *lineage_columns, *(field.value() for field in export.fields)
    )
    null_checks = {
        f"no_{field.column}": F.isnull(field.column)
        for field in export.fields
        if field.needed
    }
    return typed_df.select(
        "*", build_reject_reasons({"refused_file": F.col("refused"), **null_checks})
    ).drop("refused")


def _load_records(
    run: Run, records: DataFrame, export: Export, truncate: bool
) -> Change:
    write = run.replace if truncate else run.append
    return write(export.table, clean_records(records, export))


def _get_export(table: str) -> Export:
    if table not in EXPORTS:
        raise ValueError(
            f"There is no export of {table}; the tables are {', '.join(EXPORTS)}"
        )
    return EXPORTS[table]


def load_export_files(
    run: Run, table: str, path: str, truncate: bool = False
) -> Change:
    """Append valid records from the CSV files at or under `path` to a table, optionally truncating it first.

    If a file is missing a required column, all its records are rejected. Records are not deduplicated.
    """
    export = _get_export(table)
    return _load_records(
        run, read_export_files(run.spark, path, export.headers), export, truncate
    )


def load_export_records(
    run: Run, landing: Landing, table: str, truncate: bool = False
) -> Change:
    """Load CSV records from the `export_records` landing table, using the same rules as `load_export_files`."""
    export = _get_export(table)
    return _load_records(
        run,
        read_export_records(landing.read("export_records"), table, export.headers),
        export,
        truncate,
    )


def load_all_export_records(run: Run, landing: Landing, truncate: bool = False) -> None:
    """Load all eight exports from the landing zone, updating their tables atomically."""
    run.together(
        *(
            partial(load_export_records, run, landing, table, truncate)
            for table in EXPORTS
        )
    )


def build_file_report(records: DataFrame) -> DataFrame:
    """Validate each landed file's header, and count duplicate records and records with the wrong field count."""
    file_keys = ["export_name", "file_name", "header_line"]
    digest = F.unhex(F.sha2("record_line", 256))
    field_count = F.size(parse_csv_fields("record_line")).alias("width")
    distinct_records = records.groupBy(*file_keys, digest, field_count).count()
    counts_by_width = distinct_records.groupBy(*file_keys, "width").agg(
        F.sum("count").alias("records"), F.count("*").alias("texts")
    )

    header = parse_csv_fields("header_line")
    counts_by_file = counts_by_width.groupBy(*file_keys).agg(
        F.sum("records").alias("records"),
        (F.sum("records") - F.sum("texts")).alias("repeated_records"),
        F.sum(
            F.when(F.col("width") != F.size(header), F.col("records")).otherwise(0)
        ).alias("ragged_records"),
    )
    headers_by_export = {
        **{name: export.headers for name, export in EXPORTS.items()},
        DUMP_EXPORT: list(DUMP_HEADERS),
    }
    required_columns = empty_if_null(translate("export_name", headers_by_export))
    missing_columns = F.array_sort(F.array_except(required_columns, header))
    return counts_by_file.select(
        *file_keys,
        (F.size(missing_columns) == 0).alias("accepted"),
        missing_columns.alias("missing_columns"),
        F.array_sort(F.array_except(header, required_columns)).alias("extra_columns"),
        "records",
        "repeated_records",
        "ragged_records",
    )
