"""Ranking, deduplication and pagination without sorting a whole table or a hot key in a single task.

Every `order_by` must end in a tie-breaker column, so that results are deterministic across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.operators.staging import stage

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33

# Maximum number of rows each task may send to the single task that merges a top-k.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based rank in `rank_col`.

    For limits up to 1,000, Spark keeps only `limit` rows per key in each task before the shuffle, which
    mitigates skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, with all its columns."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical.

    Unlike `dropDuplicates`, this leaves nested columns packed and lets the scan prune their unused fields.
    """
    return first_per_key(df, keys, keys)


def split_into_sorted_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows into sorted slices of similar size.

    Adds the partition id `slice` and the row's `slice_position`, both 0-based. Range boundaries are sampled,
    so the result is staged to keep them consistent across downstream reads.
    """
    slice_cols = {
        "slice": F.spark_partition_id(),
        "slice_position": F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
    }
    return stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(slice_cols)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers in `output_col` and return the DataFrame with its row count."""
    sliced_df = split_into_sorted_slices(df, order_by)
    sizes = dict(sliced_df.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    row_number = F.expr(
        f"array({', '.join(map(str, offsets))})[slice] + slice_position"
    )
    return sliced_df.withColumn(output_col, row_number).drop(
        "slice", "slice_position"
    ), sum(sizes.values())


def add_row_numbers_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per key, splitting hot keys across partitions. Keys must not be null."""
    sliced_df = split_into_sorted_slices(df, [*keys, *order_by])
    stats_df = sliced_df.groupBy(*keys, "slice").agg(
        F.count("*").alias("_rows"), F.min("slice_position").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - F.col("_rows")
    offsets_df = stats_df.select(
        *keys, "slice", (preceding_count - F.col("_first") + 1).alias("_shift")
    )
    row_number = F.col("slice_position") + F.col("_shift")
    return sliced_df.join(offsets_df, [*keys, "slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def paginate(
    df: DataFrame, order_by: Sequence[ColumnOrName], page_size: int
) -> DataFrame:
    """Add `row_no`, `page` and `total_pages` to every row."""
    numbered_df, row_count = add_row_numbers(df, order_by, "row_no")
    total_pages = F.lit((row_count + page_size - 1) // page_size).cast("bigint")
    return numbered_df.withColumns(
        {
            "page": F.expr(f"(row_no - 1) DIV {page_size:d} + 1"),
            "total_pages": total_pages,
        }
    )


def get_page(
    df: DataFrame, order_by: Sequence[ColumnOrName], page: int, page_size: int
) -> DataFrame:
    """Return the rows of the given 1-based page. Early pages avoid a global sort."""
    if page * page_size <= _WINDOW_GROUP_LIMIT_THRESHOLD:
        return df.orderBy(*order_by).offset((page - 1) * page_size).limit(page_size)
    return (
        paginate(df, order_by, page_size)
        .filter(F.col("page") == page)
        .orderBy("row_no")
        .select(df.columns)
    )


def newest_first(time_col: ColumnOrName, id_col: ColumnOrName) -> list[Column]:
    """Return the sort order most listings use: time descending with nulls last, then id descending."""
    return [F.desc_nulls_last(time_col), F.desc(id_col)]


def get_latest_rows(df: DataFrame, time_col: str, id_col: str, limit: int) -> DataFrame:
    """Return the latest `limit` rows, for limits too large to merge in a single task.

    Daily row counts determine the earliest date needed. That cutoff is pushed down to the scan, so only
    the matching rows are sorted.
    """
    daily_counts = (
        df.groupBy(F.to_date(time_col).alias("day"))
        .count()
        .orderBy(F.desc_nulls_last("day"))
        .take(limit + 1)
    )
    for row, cumulative_count in zip(
        daily_counts, accumulate(row["count"] for row in daily_counts)
    ):
        if cumulative_count > limit:
            recent_df = (
                df.filter(F.col(time_col) >= F.lit(row["day"])) if row["day"] else df
            )
            ranked_df, _ = add_row_numbers(
                recent_df, newest_first(time_col, id_col), "_rank"
            )
            return ranked_df.filter(F.col("_rank") <= limit).drop("_rank")
    return df
