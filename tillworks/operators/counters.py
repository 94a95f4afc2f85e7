"""Running counters that are clamped at zero after each step.

Clamping makes the result order-dependent, but any segment of consecutive steps reduces to
`greatest(counter + net, at_least)`, where `net` is the sum of the deltas and `at_least` is the final value
if the counter hits zero within the segment. Adjacent segments combine into a segment of the same form, so
the history of a hot key can be computed in separate slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.operators.ranking import split_into_sorted_slices


def apply_segment(counter: Column) -> Column:
    """Return the counter value after applying the segment in the `net` and `at_least` columns."""
    return F.greatest(counter + F.col("net"), F.col("at_least"))


def combine_segments(
    segments: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Combine a bounded number of segments into one per key. Input and output have `steps`, `net` and `at_least`."""
    later_window = (
        Window.partitionBy(*key)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn(
            "at_least",
            F.col("at_least") + fill_null(F.sum("net").over(later_window), 0),
        )
        .groupBy(*key)
        .agg(
            F.sum("steps").alias("steps"),
            F.sum("net").alias("net"),
            F.max("at_least").alias("at_least"),
        )
    )


def summarise_steps(
    steps: DataFrame, key: Sequence[str], order_by: Sequence[str], delta_col: str
) -> DataFrame:
    """Aggregate any number of steps into one segment per key."""
    return combine_segments(
        _summarise_slices(
            split_into_sorted_slices(steps, [*key, *order_by]), key, delta_col
        ),
        key,
        "slice",
    )


def compute_counter_history(
    steps: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    delta_col: str,
    initial_col: str,
) -> DataFrame:
    """Add `value_before` and `value_after` to every step. `initial_col` holds each key's initial value."""
    key = [*key, initial_col]
    sliced_steps = split_into_sorted_slices(steps, [*key, *order_by])
    slice_history = _replay_segments(
        _summarise_slices(sliced_steps, key, delta_col),
        key,
        "slice",
        F.col(initial_col),
    )
    initial_values = slice_history.select(
        *key, "slice", F.col("value_before").alias("_opening")
    )
    segments = _steps_to_segments(sliced_steps, delta_col).join(
        initial_values, [*key, "slice"]
    )
    history = _replay_segments(
        segments, [*key, "slice"], "slice_position", F.col("_opening")
    )
    return history.select(*steps.columns, "value_before", "value_after")


def _steps_to_segments(steps: DataFrame, delta_col: str) -> DataFrame:
    return steps.withColumns(
        {"steps": F.lit(1), "net": F.col(delta_col), "at_least": F.lit(0)}
    )


def _summarise_slices(
    sliced_steps: DataFrame, key: Sequence[str], delta_col: str
) -> DataFrame:
    return combine_segments(
        _steps_to_segments(sliced_steps, delta_col), [*key, "slice"], "slice_position"
    )


def _replay_segments(
    segments: DataFrame, key: Sequence[str], order_col: str, initial_value: Column
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clamp_offset = F.max(F.col("at_least") - F.col("_climb")).over(running_window)
    return (
        segments.withColumn("_climb", F.sum("net").over(running_window))
        .withColumn(
            "value_after", F.col("_climb") + F.greatest(initial_value, clamp_offset)
        )
        .withColumn(
            "value_before", F.coalesce(F.lag("value_after").over(window), initial_value)
        )
    )
