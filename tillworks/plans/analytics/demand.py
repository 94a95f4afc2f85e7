"""Demand forecasts for inventory planning, based on scheduled renewals and sales trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.lists import select_struct_fields
from tillworks.functions.nulls import fill_null
from tillworks.functions.numbers import integer
from tillworks.functions.text import non_blank, translate
from tillworks.functions.times import time
from tillworks.operators.ranking import first_per_key
from tillworks.operators.staging import stage
from tillworks.sources.provider import latest_response_first, parse_responses

# Daily and weekly periods are measured in days; monthly and yearly periods in months.
_PERIOD_UNITS = {"day": 1, "week": 7, "month": 1, "year": 12}
# Cap the interval to avoid overflow. At or above this value, the next renewal is after the year 9999 anyway.
_MAX_BILLING_INTERVAL = 10_000_000

TREND_WEEKS = 26
"""Length of the forecast's lookback window, in weeks."""


def _renewal_days(first_day: date, last_day: date) -> Column:
    """Return a subscription's renewal dates within the range, without iterating over earlier renewals."""
    due_date = F.col("due")
    step = F.col("step")
    is_monthly = F.col("monthly")

    def cycles_until(day: date) -> Column:
        months = (day.year - F.year(due_date)) * 12 + day.month - F.month(due_date)
        return (
            F.when(is_monthly, months).otherwise(F.datediff(F.lit(day), due_date))
            / step
        )

    def get_renewal_date(cycle: Column) -> Column:
        offset = (cycle * step).cast("int")
        return F.when(is_monthly, F.add_months(due_date, offset)).otherwise(
            F.date_add(due_date, offset)
        )

    first_cycle = F.greatest(F.ceil(cycles_until(first_day)), F.lit(0))
    last_cycle = F.floor(cycles_until(last_day))
    renewal_dates = F.transform(
        F.when(first_cycle <= last_cycle, F.sequence(first_cycle, last_cycle)),
        get_renewal_date,
    )
    return F.filter(renewal_dates, lambda day: day.between(first_day, last_day))


def forecast_renewal_demand(
    subscriptions_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast the `units` that active subscriptions will order per `sku` and `day` in the date range."""
    active_df = subscriptions_df.filter(
        (F.col("status") == "active") & (F.col("billing_interval") >= 1)
    )
    interval = F.least("billing_interval", F.lit(_MAX_BILLING_INTERVAL))
    schedules_df = active_df.select(
        F.to_date(time("next_payment_date_gmt")).alias("due"),
        (interval * translate("billing_period", _PERIOD_UNITS)).alias("step"),
        F.col("billing_period").isin("month", "year").alias("monthly"),
        F.inline(select_struct_fields("line_items", "sku", "quantity")),
    )
    lines_df = schedules_df.withColumn("sku", non_blank("sku")).filter(
        F.col("sku").isNotNull() & (F.col("quantity") > 0)
    )
    renewals_df = lines_df.select(
        "sku", "quantity", F.explode(_renewal_days(first_day, last_day)).alias("day")
    )
    return renewals_df.groupBy("sku", "day").agg(F.sum("quantity").alias("units"))


def get_available_stock(responses_df: DataFrame) -> DataFrame:
    """Return the latest parseable `available` stock level for each `sku`."""
    stock_df = parse_responses(responses_df, "product_stock").select(
        non_blank("answer.Sku").alias("sku"),
        integer("answer.Stock.StockAvailable").alias("available"),
        "fetched_at",
        "response_id",
    )
    return first_per_key(stock_df.dropna(), ["sku"], latest_response_first()).select(
        "sku", "available"
    )


def compute_shortfalls(demand_df: DataFrame, stock_df: DataFrame) -> DataFrame:
    """Compute each SKU's shortfall and the first day on which cumulative demand exceeds stock."""
    on_hand = fill_null("available", 0)
    cumulative_demand = F.sum("units").over(Window.partitionBy("sku").orderBy("day"))
    return (
        demand_df.withColumn("so_far", cumulative_demand)
        .join(stock_df, "sku", "left")
        .groupBy("sku")
        .agg(
            F.sum("units").alias("units_due"),
            F.max("available").alias("available"),
            F.greatest(F.sum("units") - F.max(on_hand), F.lit(0)).alias("shortfall"),
            F.min(F.when(F.col("so_far") > on_hand, F.col("day"))).alias("short_from"),
        )
    )


def _sum_over_weeks(value: Column, first_week: int, last_week: int = -1) -> Column:
    """Sum `value` over an inclusive range of `week` offsets, where -1 is the last week before the forecast."""
    return fill_null(
        F.sum(F.when(F.col("week").between(first_week, last_week), value)), 0
    )


def _centered_week() -> Column:
    """Return the offset of `week` from the midpoint of the trend window, doubled to keep it an integer."""
    return 2 * F.col("week") + TREND_WEEKS + 1


def _recency_weighted_units() -> Column:
    """Sum units over the trend window, with weights that increase linearly toward the latest week."""
    return _sum_over_weeks(
        F.col("units") * (F.col("week") + TREND_WEEKS + 1), -TREND_WEEKS
    )


def _fit_linear_trend(weekly_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to total weekly units and return it as one struct, with R-squared in `fit`.

    All sums are over integers, so the result does not depend on task completion order.
    """
    units = F.col("units")
    totals_df = weekly_df.groupBy("week").agg(
        F.sum(units).cast("decimal(18,0)").alias("units")
    )
    sum_y, sum_yy, sum_xy = (
        _sum_over_weeks(value, -TREND_WEEKS).cast("double")
        for value in (units, units * units, units * _centered_week())
    )
    slope = sum_xy * 6 / (TREND_WEEKS**3 - TREND_WEEKS)
    r_squared = F.try_divide(slope * sum_xy / 2, sum_yy - sum_y * sum_y / TREND_WEEKS)
    return totals_df.agg(
        F.struct(
            (sum_y / TREND_WEEKS).alias("level"),
            slope.alias("slope"),
            F.least(F.greatest(r_squared, F.lit(0.0)), F.lit(1.0)).alias("fit"),
            _recency_weighted_units().cast("double").alias("recent_units"),
        )
    )


def forecast_family_demand(
    lines_df: DataFrame, start_date: date, weeks: int = 4, baseline_weeks: int = 8
) -> DataFrame:
    """Return weekly forecast, baseline and actual units per product family from `start_date`, a Monday.

    The baseline is the mean of the previous `baseline_weeks` weeks. A single family's sales are too noisy to
    estimate a trend, so one line is fitted to all families and allocated by share of recent sales. The forecast
    blends that trend with the baseline, weighting the trend by its R-squared. Both use only sales before
    `start_date`.
    """
    week, units = F.col("week"), F.col("units")
    sales_df = lines_df.filter((F.col("quantity") > 0) & F.col("family").isNotNull())
    week_offset = F.floor(
        F.datediff(F.to_date("sold_at"), F.lit(start_date)) / 7
    ).alias("week")
    weekly_df = stage(
        sales_df.groupBy("family", week_offset).agg(F.sum("quantity").alias("units"))
    )
    families_df = weekly_df.groupBy("family").agg(
        F.min(week).alias("first_week"),
        _recency_weighted_units().alias("recent_units"),
        (_sum_over_weeks(units, -baseline_weeks) / baseline_weeks).alias(
            "baseline_units"
        ),
        F.array(
            *(_sum_over_weeks(units, offset, offset) for offset in range(weeks))
        ).alias("actuals"),
    )
    horizon_df = families_df.filter(F.col("first_week") < 0).select(
        "*", F.posexplode("actuals").alias("week", "actual_units")
    )

    trend_units = F.greatest(
        F.col("trend.level") + F.col("trend.slope") * _centered_week() / 2, F.lit(0.0)
    )
    share = fill_null(F.try_divide("recent_units", "trend.recent_units"), 0.0)
    r_squared = F.col("trend.fit")
    return horizon_df.withColumn("trend", _fit_linear_trend(weekly_df).scalar()).select(
        "family",
        F.date_add(F.lit(start_date), week * 7).alias("week_start"),
        "actual_units",
        "baseline_units",
        (
            r_squared * share * trend_units + (1 - r_squared) * F.col("baseline_units")
        ).alias("forecast_units"),
    )
