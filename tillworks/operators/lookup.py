"""Skew-aware joins between a large DataFrame and a lookup table with a few rows per key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.functions.text import translate
from tillworks.operators.staging import stage, stage_and_measure

BROADCAST_BYTES = 8 * 1024 * 1024
"""Maximum staged size of a table that can be broadcast."""

MAX_HOT_KEYS = 100
"""Upper bound on the number of hot keys. A key is hot if it holds more than 1 / MAX_HOT_KEYS of the rows."""

# Hash partitioning assigns salt buckets to tasks unevenly, so use many small buckets to balance the load.
_PIECES_PER_TASK = 16


def can_broadcast(spark: SparkSession, staged_bytes: int) -> bool:
    """Return whether `staged_bytes` is within the broadcast limit and the session has broadcast joins enabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return staged_bytes <= BROADCAST_BYTES and not broadcast_disabled


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage one side of a non-skewed join, and add a broadcast hint if its measured size allows."""
    staged, size_bytes = stage_and_measure(df)
    return F.broadcast(staged) if can_broadcast(df.sparkSession, size_bytes) else staged


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
    at_most_bytes: int | None = None,
) -> DataFrame:
    """Left or inner join `df` to `lookup_df`, broadcasting or salting to avoid skew.

    The lookup table is staged and measured. A small one is broadcast, unless the session disables broadcast joins.
    Otherwise hot keys are salted by the `spread_by` column, and only the lookup rows for those keys are replicated.
    Adaptive query execution (AQE) alone is not enough: it does not split a skewed join when one side comes directly
    from an aggregation, as most lookup tables do. Salting also stages `df` so that hot key detection does not
    recompute it, so pass only the columns you need.

    If the lookup table is derived from data of known size, pass that size as the upper bound `at_most_bytes`. The
    lookup table is not staged if the bound is small enough to broadcast. Whenever a bound is given, `df` is
    assumed to be materialised already.
    """
    spark, size_bytes = df.sparkSession, at_most_bytes
    if size_bytes is None or not can_broadcast(spark, size_bytes):
        lookup_df, size_bytes = stage_and_measure(lookup_df)
    if can_broadcast(spark, size_bytes):
        return df.join(F.broadcast(lookup_df), list(key), how)

    if at_most_bytes is None:
        df = stage(df)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key)
    )
    total_buckets = _PIECES_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_by_hash = {
        value: ceil(share * total_buckets)
        for value, share in _estimate_hot_key_shares(df, key_hash).items()
    }
    n_buckets = (
        fill_null(translate(key_hash, buckets_by_hash), 1)
        if buckets_by_hash
        else F.lit(1)
    ).cast("bigint")
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def _estimate_hot_key_shares(df: DataFrame, value: Column) -> dict[int, float]:
    """Estimate each hot key's fraction of the rows with a fixed-size sketch. Errors affect balance, not correctness."""
    sketch = F.expr(f"approx_top_k(value, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})")
    row_count, top_k = df.select(value.alias("value")).agg(F.count("*"), sketch).first()
    return {
        entry["item"]: entry["count"] / row_count
        for entry in top_k
        if entry["count"] * MAX_HOT_KEYS > row_count
    }
