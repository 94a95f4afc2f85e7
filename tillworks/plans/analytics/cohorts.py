"""Subscription retention by monthly cohort."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.times import timestamp_literal, trunc_to_month, time
from tillworks.plans.relational.upserts import schedule_date

NEVER_STARTED_STATUSES = ("pending", "trash")
ENDED_STATUSES = ("cancelled", "expired")


def compute_retention(subscriptions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count ended and retained subscriptions per `cohort` and month, through the month of `as_of`.

    An ended subscription with no end date falls back to its last modification time, and an end date is never
    earlier than the start. Subscriptions are first aggregated by start and end month, so the remaining steps
    run on a small table.
    """
    start = F.col("start_date")
    cutoff = timestamp_literal(as_of)
    end = F.greatest(
        F.coalesce(schedule_date("end_date"), time("date_modified")), start
    )
    end_month = F.when(
        F.col("status").isin(*ENDED_STATUSES) & (end <= cutoff), trunc_to_month(end)
    )
    dated_df = subscriptions_df.withColumn("start_date", schedule_date("start_date"))
    started_df = dated_df.filter(
        ~fill_null("status", "").isin(*NEVER_STARTED_STATUSES) & (start <= cutoff)
    )
    counts_df = started_df.groupBy(
        trunc_to_month(start).alias("cohort"), end_month.alias("month")
    ).count()

    ended_by_month = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("month"), F.struct("month", "count")))
    )
    cohorts_df = counts_df.groupBy("cohort").agg(
        F.sum("count").alias("started"), ended_by_month.alias("ends")
    )
    months = F.sequence("cohort", trunc_to_month(cutoff), F.expr("INTERVAL 1 MONTH"))
    ended_counts = F.transform(
        months, lambda month: fill_null(F.try_element_at("ends", month), 0)
    )
    cohort_months_df = cohorts_df.select(
        "cohort", "started", F.posexplode(ended_counts).alias("age_months", "ended")
    )
    retained = F.col("started") - F.sum("ended").over(
        Window.partitionBy("cohort").orderBy("age_months")
    )
    retention_df = cohort_months_df.select(
        "cohort", "age_months", "started", "ended", retained.alias("retained")
    )
    return retention_df.withColumn("retention", F.col("retained") / F.col("started"))
