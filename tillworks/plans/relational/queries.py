"""Query wrappers that run the relational jobs on a landing directory and return their output as DataFrames."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF, PULL_START
from tillworks.functions.numbers import MONEY_TYPE, sum_money
from tillworks.plans.pulls import replay_pulls
from tillworks.plans.relational import (
    csv_loads,
    refresh,
    stock,
    tables,
    upserts,
    validation,
)
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Change
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing

# (table, entity key, amount column summed as a control total) for each refreshed table.
_REFRESH_CHECKS = (
    (tables.CUSTOMERS, "customer_id", None),
    (tables.PRODUCTS, "product_id", None),
    (tables.STOCK, "sku", None),
    (tables.SUBSCRIPTIONS, "subscription_id", None),
    (tables.SUBSCRIPTION_ITEMS, "subscription_id", "line_total"),
    (tables.SUBSCRIPTION_SHIPPING, "subscription_id", "shipping_cost"),
    (tables.ORDERS, "order_id", "order_total"),
    (tables.ORDER_ITEMS, "order_id", "line_total"),
    (tables.ORDER_SHIPPING, "order_id", "shipping_cost"),
)


def _load_export(
    spark: SparkSession, data_dir: str, export: csv_loads.Export
) -> DataFrame:
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return warehouse.execute(
        csv_loads.load_export_records, landing, export.table.name
    ).written.rows()


def _load_as_exported(
    spark: SparkSession, data_dir: str, export: csv_loads.Export, **names: str
) -> DataFrame:
    """Load an export and return it in the export's column order, with columns renamed according to `names`."""
    df = _load_export(spark, data_dir, export).select(
        "record_id", *(field.column for field in export.fields)
    )
    return df.withColumnsRenamed(names)


def _rebuild_table(
    spark: SparkSession, data_dir: str, job: Callable[[Run, Landing], Change]
) -> DataFrame:
    result = Warehouse.scratch(spark).execute(
        job, Landing(spark, data_dir).since(PULL_START)
    )
    return result.written.rows().drop("record_id")


def _with_refreshed_flag(result: Change) -> DataFrame:
    unchanged_df = result.kept.rows().withColumn("refreshed", F.lit(False))
    return unchanged_df.unionByName(
        result.written.rows().withColumn("refreshed", F.lit(True))
    ).drop("record_id")


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer export into typed columns, normalising email addresses and phone numbers."""
    return _load_export(spark, data_dir, csv_loads.CUSTOMERS)


def load_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product export into typed columns. The ID, name and both dates are required."""
    return _load_export(spark, data_dir, csv_loads.PRODUCTS)


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order export into the 34 columns of the orders table. Dates may be epoch seconds."""
    return _load_export(spark, data_dir, csv_loads.ORDERS)


def load_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order item export into typed columns. Both IDs, a type, a name and a positive quantity are required."""
    names = {"item_type": "order_item_type", "item_name": "order_item_name"}
    return _load_as_exported(spark, data_dir, csv_loads.ORDER_ITEMS, **names)


def load_order_shipping_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order shipping export into typed columns. Both IDs and the shipping method are required."""
    return _load_as_exported(spark, data_dir, csv_loads.ORDER_SHIPPING)


def load_subscriptions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscription export into typed columns. The ID and start date are required."""
    return _load_export(spark, data_dir, csv_loads.SUBSCRIPTIONS)


def load_subscription_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscription item export into typed columns. Only the item and subscription IDs are required."""
    names = {
        "item_type": "subscription_item_type",
        "item_name": "subscription_item_name",
        "sku": "product_sku",
    }
    return _load_as_exported(spark, data_dir, csv_loads.SUBSCRIPTION_ITEMS, **names)


def load_subscription_shipping_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscription shipping export into typed columns. Only the line and subscription IDs are required."""
    return _load_as_exported(
        spark,
        data_dir,
        csv_loads.SUBSCRIPTION_SHIPPING,
        shipping_method="shipping_method_name",
    )


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validation results, duplicate records and field count mismatches for each export file."""
    return csv_loads.build_file_report(Landing(spark, data_dir).read("export_records"))


def _read_logged_counts(warehouse: Warehouse, job: Callable) -> DataFrame:
    runs = warehouse.run_log().filter(F.col("job") == job.__name__)
    return runs.select(F.explode("counts").alias("table_name", "counts"))


def export_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight exports and return the read, accepted and rejected counts per table from the run log."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(csv_loads.load_all_export_records, Landing(spark, data_dir))
    counts = _read_logged_counts(warehouse, csv_loads.load_all_export_records)
    return counts.selectExpr(
        "table_name", "counts.read AS records", "counts.accepted", "counts.rejected"
    )


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    # Tables that are fully overwritten on every refresh need no historical load.
    overwrite_steps = set(refresh.STEPS) - {"orders", "stock"}
    with warehouse.run("load_history") as run:
        refresh.refresh_warehouse(run, landing.before(PULL_START), skip=overwrite_steps)
    warehouse.execute(refresh.refresh_warehouse, landing.since(PULL_START), AS_OF)
    return warehouse


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh and return row counts, distinct key counts and control totals for the nine tables."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    summaries = (
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_column).alias("distinct_keys"),
            (
                sum_money(amount_column)
                if amount_column
                else F.lit(None).cast(MONEY_TYPE)
            ).alias("amount"),
        )
        for table, key_column, amount_column in _REFRESH_CHECKS
    )
    return reduce(DataFrame.unionByName, summaries)


def refresh_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh and return the rejected and written counts per table from the run log."""
    counts = _read_logged_counts(
        _build_refreshed_warehouse(spark, data_dir), refresh.refresh_warehouse
    )
    return counts.select("table_name", "counts.rejected", "counts.written").fillna(0)


def refresh_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table rebuilt from the latest pull's customers and subscribers."""
    return _rebuild_table(spark, data_dir, refresh.refresh_customers)


def refresh_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table rebuilt from the latest pull."""
    return _rebuild_table(spark, data_dir, refresh.refresh_products).drop(
        "product_type_taxonomy_id"
    )


def refresh_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock table after backfilling the last eight dates with the latest stock snapshot."""
    result = replay_pulls(spark, data_dir, stock.refresh_stock, as_of=AS_OF)
    return (result.kept + result.written).rows()


def refresh_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions table rebuilt from the latest pull."""
    return _rebuild_table(spark, data_dir, refresh.refresh_subscriptions)


def refresh_subscription_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription items table rebuilt from the latest pull."""
    return _rebuild_table(spark, data_dir, refresh.refresh_subscription_items).drop(
        "item_type"
    )


def refresh_subscription_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription shipping table rebuilt from the latest pull."""
    df = _rebuild_table(spark, data_dir, refresh.refresh_subscription_shipping)
    return df.withColumnRenamed("shipping_method", "shipping_method_name")


def refresh_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after refreshing the last 30 days, with the merge action for each row."""
    return (
        replay_pulls(spark, data_dir, refresh.refresh_orders, as_of=AS_OF)
        .with_actions()
        .drop("record_id")
    )


def refresh_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items table after replacing the line items of orders from the last 30 days."""
    result = replay_pulls(spark, data_dir, refresh.refresh_order_items, as_of=AS_OF)
    return _with_refreshed_flag(result).drop("item_type", "tax_class")


def refresh_order_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order shipping table after replacing the shipping lines of orders from the last 30 days."""
    return _with_refreshed_flag(
        replay_pulls(spark, data_dir, refresh.refresh_order_shipping, as_of=AS_OF)
    )


def replace_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the last 30 days of orders and return each order's merge action, including deletes."""
    result = replay_pulls(
        spark, data_dir, refresh.refresh_orders, as_of=AS_OF, drop_vanished=True
    )
    df = result.with_actions().unionByName(
        result.deleted().withColumn("action", F.lit("delete"))
    )
    return df.select("order_id", "action", "order_date", "order_status", "order_total")


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table after upserting the latest pull by email address."""
    return (
        replay_pulls(spark, data_dir, upserts.upsert_customers)
        .with_actions()
        .drop("record_id")
    )


def customers_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table derived from the earliest order for each email address."""
    result = Warehouse.scratch(spark).execute(
        upserts.upsert_customers_from_orders, Landing(spark, data_dir)
    )
    return result.written.rows().drop("record_id")


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table after upserting the latest pull."""
    return (
        replay_pulls(spark, data_dir, upserts.upsert_products)
        .with_actions()
        .drop("record_id", "product_type_taxonomy_id")
    )


def upsert_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions table after upserting the latest pull."""
    return (
        replay_pulls(spark, data_dir, upserts.upsert_subscriptions)
        .with_actions()
        .drop("record_id")
    )


def merge_known_subscription_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription items table after upserting line items only for subscriptions already in it."""
    df = replay_pulls(
        spark, data_dir, upserts.upsert_subscription_items, known_only=True
    ).with_actions()
    item_columns = [
        "item_name",
        "product_id",
        "variation_id",
        "sku",
        "quantity",
        "line_subtotal",
        "line_total",
    ]
    return df.select("subscription_item_id", "subscription_id", *item_columns, "action")


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the orders table after upserting the last 60 days."""
    df = replay_pulls(
        spark, data_dir, upserts.upsert_orders, as_of=AS_OF
    ).with_actions()
    order_columns = [
        "order_id",
        "order_date",
        "order_modified",
        "order_status",
        "customer_id",
    ]
    payment_columns = [
        "currency",
        "order_total",
        "order_tax",
        "date_paid",
        "date_completed",
        "billing_email",
    ]
    return df.select(*order_columns, *payment_columns, "action")


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items table after upserting the line items of orders from the last 60 days."""
    result = replay_pulls(spark, data_dir, upserts.upsert_order_items, as_of=AS_OF)
    return result.with_actions().drop("record_id", "line_no", "item_type")


def upsert_order_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order shipping table after upserting the shipping lines of orders from the last 60 days."""
    result = replay_pulls(spark, data_dir, upserts.upsert_order_shipping, as_of=AS_OF)
    return result.with_actions().drop("record_id", "line_no")


def load_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve stock measures and the standard product name per SKU and day."""
    return (
        Warehouse.scratch(spark)
        .execute(stock.load_daily_stock, Landing(spark, data_dir))
        .written.rows()
    )


def standard_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock for each SKU with a standard name, including SKUs with no valid provider response."""
    landing = Landing(spark, data_dir)
    return stock.get_latest_stock(
        stock.get_standard_names(landing.read("sku_rules")),
        landing.read("provider_responses"),
    )


def order_document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined orders, line items and shipping lines from all fetches, with their reject reasons."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(validation.validate_orders, Landing(spark, data_dir))
    return warehouse.rejects(validation.ORDER_ELEMENTS).drop("run_id")
