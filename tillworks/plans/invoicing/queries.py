"""Invoicing jobs and reports exposed as queries over a landing directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import AS_OF
from tillworks.plans.invoicing import batches, invoices, vat
from tillworks.sinks.warehouse import Warehouse
from tillworks.sources.landing import Landing


def monthly_invoice_run(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF.date()
) -> DataFrame:
    """Return last month's invoice totals for every requested account."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(invoices.invoice_last_month, Landing(spark, data_dir), run_date)
    return warehouse.read(invoices.INVOICES).drop(
        "origin", "company", "customer_name", "address", "postcode", "city"
    )


def invoice_listed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice address and totals for every order requested by staff."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(invoices.invoice_orders, Landing(spark, data_dir))
    return warehouse.read(invoices.INVOICES).drop(
        "origin", "account_email", "customer_id"
    )


def invoice_run_with_batches(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF.date()
) -> DataFrame:
    """Return every due invoice with its address, totals, VAT and lines, including their production batches."""
    warehouse = Warehouse.scratch(spark)
    warehouse.execute(invoices.invoice_all_due, Landing(spark, data_dir), run_date)
    headers = warehouse.read(invoices.INVOICES).drop("customer_id")
    return invoices.assemble_invoices(headers, warehouse.read(invoices.INVOICE_LINES))


def invoice_lines_with_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines of all completed orders, each with its best-matching production batch."""
    landing = Landing(spark, data_dir)
    completed_orders = landing.current("order_docs").filter(
        F.col("status") == "completed"
    )
    responses = landing.read("provider_responses")
    order_batches = batches.order_batches(
        responses, batches.get_product_descriptions(responses)
    )
    lines = invoices.build_invoice_lines(
        invoices.build_invoice_drafts(completed_orders), order_batches
    )
    return lines.select(invoices.INVOICE_LINES.schema.names)


def batch_recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and buyers that received each production batch, for product recalls."""
    landing = Landing(spark, data_dir)
    return batches.build_recall_trace(
        landing.read("provider_responses"), landing.current("order_docs")
    )


def monthly_vat_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the VAT on all completed orders by month and billing country."""
    return vat.aggregate_monthly_vat(Landing(spark, data_dir).current("order_docs"))
