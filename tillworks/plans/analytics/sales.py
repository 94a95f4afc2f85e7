"""Monthly aggregates of orders, buyers and product family sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import select_struct_fields
from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import parse_amount_or_zero, sum_money
from tillworks.functions.text import email_key
from tillworks.functions.times import trunc_to_month, time
from tillworks.operators.staging import stage
from tillworks.plans.catalog.labels import offer_columns, with_labels

SOLD_STATUSES = ("completed", "processing")

# A sketch with 2^15 buckets takes 16 kB and has an average relative error of 0.6%.
_HLL_LG_CONFIG_K = 15
_TRAILING_MONTHS = 12


def aggregate_monthly_orders(orders_df: DataFrame) -> DataFrame:
    """Compute monthly order count and value across all statuses, zero-filling gaps between the first and last month."""
    dated_df = orders_df.select(
        trunc_to_month(time("date_created")).alias("month"),
        parse_amount_or_zero("total").alias("total"),
    )
    agg_exprs = (
        F.count("*").alias("order_count"),
        sum_money("total").alias("total_value"),
    )
    monthly_df = stage(dated_df.groupBy("month").agg(*agg_exprs))
    calendar_df = monthly_df.agg(
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias(
            "months"
        )
    )
    return (
        calendar_df.select(F.explode("months").alias("month"))
        .join(monthly_df, "month", "left")
        .fillna(0)
    )


def estimate_monthly_buyers(orders_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers for each month and for the trailing twelve months that include it.

    Orders are scanned once to build a HyperLogLog sketch per month, and the trailing estimates merge those sketches.
    """
    purchases_df = orders_df.select(
        trunc_to_month(time("date_created")).alias("bought_in"),
        email_key("billing.email").alias("buyer"),
    )
    sketches_df = purchases_df.groupBy("bought_in").agg(
        F.count("buyer").alias("orders"),
        F.hll_sketch_agg("buyer", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    exploded_df = sketches_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(_TRAILING_MONTHS - 1)))
    )
    is_purchase_month = F.col("age") == 0
    monthly_df = exploded_df.groupBy(
        F.add_months("bought_in", F.col("age")).alias("month")
    ).agg(
        F.max(F.when(is_purchase_month, F.col("orders"))).alias("orders"),
        F.max(F.when(is_purchase_month, F.hll_sketch_estimate("sketch"))).alias(
            "buyers"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers_12m"),
    )
    return monthly_df.filter(F.col("month").isNotNull() & (F.col("orders") > 0))


def get_sold_lines(orders_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the line items of orders with a sold status and a creation date, enriched with product labels."""
    sold_df = orders_df.filter(F.col("status").isin(*SOLD_STATUSES)).select(
        F.col("id").alias("order_id"),
        time("date_created").alias("sold_at"),
        select_struct_fields(
            "line_items", "product_id", "quantity", "total", "meta_data"
        ).alias("lines"),
    )
    lines_df = sold_df.filter(F.col("sold_at").isNotNull()).select(
        "order_id", "sold_at", F.inline("lines")
    )
    parsed_df = lines_df.select(
        "order_id",
        "sold_at",
        "product_id",
        fill_null("quantity", 0).alias("quantity"),
        parse_amount_or_zero("total").alias("total"),
        *offer_columns("meta_data.key"),
    )
    return with_labels(parsed_df, labels_df, spread_by="order_id")


def aggregate_family_sales(lines_df: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by month and product family."""
    quantity = F.col("quantity")
    unit_measures = {
        "units": quantity,
        "base_units": quantity * fill_null("pack_size", 1),
        **{
            f"{flag}_units": F.when(F.col(flag), quantity).otherwise(0)
            for flag in ("discounted", "bump", "upsell")
        },
    }
    # Pre-aggregating by order replaces a distinct order count with a plain count and needs no extra shuffle.
    per_order_df = lines_df.groupBy(
        "order_id",
        trunc_to_month("sold_at").alias("month"),
        fill_null("family", "unknown").alias("family"),
    ).agg(
        *(F.sum(expr).alias(name) for name, expr in unit_measures.items()),
        F.sum("total").alias("total"),
    )
    return per_order_df.groupBy("month", "family").agg(
        F.count("*").alias("orders"),
        *(F.sum(name).alias(name) for name in unit_measures),
        sum_money("total").alias("revenue"),
    )
