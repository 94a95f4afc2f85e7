"""Churn prediction for active subscriptions.

The model is a scorecard. Each subscription feature gets a weight of evidence estimated from the training set,
and the weights are summed on the log-odds scale. It is fitted in one pass from exact counts, so scores are
deterministic and staff can see why a subscription scores high.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null, empty_if_null
from tillworks.functions.text import translate
from tillworks.functions.times import time
from tillworks.operators.lookup import lookup
from tillworks.operators.staging import stage
from tillworks.plans.crm.subscriptions import ENDED_STATUSES

HOLDOUT_MODULUS = 5

# Smoothing prior: each feature gets this many pseudo-observations at the overall churn rate.
_PRIOR_ROWS = 25
_PERIOD_DAYS = {"day": 1.0, "week": 7.0, "month": 30.0, "year": 365.0}


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(1))))


def _build_features(as_of: date) -> Column:
    """Build an array of a subscription's categorical features, as strings such as 'payment=ideal'."""
    features = {
        "payment": F.col("payment_method"),
        "coupon": F.size(empty_if_null("coupon_lines.code")) > 0,
        "lines": F.least(F.size(empty_if_null("line_items.id")), F.lit(2)),
        "cycle": _log2_bucket(
            F.col("billing_interval") * translate("billing_period", _PERIOD_DAYS)
        ),
        "age": _log2_bucket(
            F.datediff(F.lit(as_of), F.to_date(time("date_created")))
            / _PERIOD_DAYS["month"]
        ),
    }
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def build_labeled_examples(
    earlier_df: DataFrame, later_df: DataFrame, as_of: date
) -> DataFrame:
    """Return features (`traits`), the later `churned` label and a `split` for each previously active subscription."""
    labels_df = later_df.select(
        "id", fill_null(F.col("status").isin(*ENDED_STATUSES), False).alias("churned")
    )
    features_df = earlier_df.filter(F.col("status") == "active").select(
        "id", _build_features(as_of).alias("traits")
    )
    split = F.when(F.col("id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    labeled_df = features_df.join(labels_df, "id")
    return labeled_df.select(
        F.col("id").alias("subscription_id"), split.alias("split"), "churned", "traits"
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _smoothed_churn_rate(train_df: DataFrame) -> Column:
    return train_df.agg((F.count_if("churned") + 1) / (F.count("*") + 2)).scalar()


def fit_scorecard(train_df: DataFrame) -> DataFrame:
    """Estimate the `weight` of each feature (`trait`): its contribution to the log-odds of churn."""
    counts = train_df.select(F.explode("traits").alias("trait"), "churned").groupBy(
        "trait"
    )
    counts = counts.agg(
        F.count("*").alias("subscriptions"), F.count_if("churned").alias("ended")
    )
    base_rate = F.col("average")
    smoothed_rate = (F.col("ended") + _PRIOR_ROWS * base_rate) / (
        F.col("subscriptions") + _PRIOR_ROWS
    )
    # Cast to decimal so the sum of a subscription's weights does not depend on summation order.
    weight = (_log_odds(smoothed_rate) - _log_odds(base_rate)).cast("decimal(12,9)")
    return counts.withColumn("average", _smoothed_churn_rate(train_df)).select(
        *counts.columns, weight.alias("weight")
    )


def scores(labeled_df: DataFrame) -> DataFrame:
    """Predict each example's churn probability with a scorecard fitted only on the 'train' split."""
    labeled_df = stage(labeled_df)
    train_df = labeled_df.filter(F.col("split") == "train")
    features_df = labeled_df.withColumn("trait", F.explode("traits")).drop("traits")
    weighted_df = lookup(
        features_df, fit_scorecard(train_df), ["trait"], spread_by="subscription_id"
    )
    by_example = weighted_df.groupBy("subscription_id", "split", "churned")
    evidence_df = by_example.agg(fill_null(F.sum("weight"), 0).alias("evidence"))
    log_odds = _log_odds(F.col("average")) + F.col("evidence")
    return evidence_df.withColumn("average", _smoothed_churn_rate(train_df)).select(
        "subscription_id",
        "split",
        "churned",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
    )
