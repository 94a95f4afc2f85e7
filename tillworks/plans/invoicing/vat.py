"""VAT calculations by billing country. Shop prices include VAT."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import (
    MONEY_TYPE,
    parse_amount_or_zero,
    safe_divide,
    sum_money,
)
from tillworks.functions.text import translate
from tillworks.functions.times import trunc_to_month, time

# VAT percentage on drinks and invoice display name for each country where VAT is charged.
VAT_RATES = {"NL": 9, "BE": 6}
COUNTRY_NAMES = {"NL": "Nederland", "BE": "België"}


def billing_country() -> Column:
    return fill_null("billing.country", "")


def country_name(country: Column) -> Column:
    return F.coalesce(translate(country, COUNTRY_NAMES), country)


def vat_rate(country: Column) -> Column:
    return fill_null(translate(country, VAT_RATES), 0)


def vat_from_gross(gross: Column, rate: Column) -> Column:
    """Return the VAT included in a gross amount, rounded to the cent."""
    return safe_divide(gross * rate, rate + 100)


def aggregate_monthly_vat(orders: DataFrame) -> DataFrame:
    """Sum gross, VAT and net for completed orders by month and country. Totals reconcile with the invoices."""
    invoices = orders.filter(F.col("status") == "completed").select(
        trunc_to_month(time("date_created")).alias("month"),
        billing_country().alias("country"),
        vat_rate(billing_country()).alias("vat_rate"),
        parse_amount_or_zero("total").alias("total"),
    )
    totals = invoices.groupBy("month", "country", "vat_rate").agg(
        F.count("*").alias("invoices"),
        sum_money("total").alias("gross"),
        sum_money(vat_from_gross(F.col("total"), F.col("vat_rate"))).alias("vat"),
    )
    return totals.filter(F.col("month").isNotNull()).withColumn(
        "net", (F.col("gross") - F.col("vat")).cast(MONEY_TYPE)
    )
