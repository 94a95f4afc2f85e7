"""Shared training utilities: bounded, deterministic sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import sanitize_text
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import first_per_key, top_n_per_key


def sample_by_hash(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """Sample the rows with the lowest id hashes, so the result does not depend on partitioning or retries."""
    candidates = df.filter(_hash_prefilter(id_col, max_rows, F.lit(df.count())))
    return candidates.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)


def sample_stratified(
    df: DataFrame, id_col: str, label_col: str, max_per_label: int, max_rows: int
) -> DataFrame:
    """Sample every label, however rare, as in `sample_by_hash`. Rows are taken round-robin by label up to `max_rows`."""
    with_counts = lookup(
        df,
        df.groupBy(label_col).agg(F.count("*").alias("_rows")),
        [label_col],
        spread_by=id_col,
    )
    candidates = with_counts.filter(
        _hash_prefilter(id_col, max_per_label, F.col("_rows"))
    )
    ranked = top_n_per_key(
        candidates, [label_col], [F.xxhash64(id_col), id_col], max_per_label, "_turn"
    )
    return ranked.orderBy("_turn", label_col).limit(max_rows).select(df.columns)


def _hash_prefilter(id_col: str, sample_size: int, row_count: Column) -> Column:
    """Build a predicate that keeps about `sample_size` of `row_count` rows, plus a safety margin.

    Without it, every task would send its own top N rows to a single task.
    """
    return F.xxhash64(id_col) / 2.0**64 + 0.5 <= (
        1.2 * sample_size + 100
    ) / F.greatest(row_count, F.lit(1))


def join_texts(
    sample: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Join one `text` to each sampled row. The sample's row limit makes it safe to broadcast."""
    joined = docs.select(id_col, F.col(text_col).alias("text")).join(
        F.broadcast(sample), id_col
    )
    return first_per_key(joined, sample.columns, [F.xxhash64("text")]).withColumn(
        "text", sanitize_text("text")
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for weight, first_moment, second_moment, gradient in zip(
            self._weights, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
