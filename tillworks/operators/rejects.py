"""Helpers for flagging invalid records instead of dropping them.

A transformation adds a `reasons` column. On write, rows with a reason are routed to the table's rejects
and the rest pass through, so accepted and rejected rows always add up to the input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.nulls import non_empty

REASONS_COLUMN = "reasons"


def build_reject_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the reject conditions that are true, in order, or null for a valid record."""
    # Concatenate and split a string, because filtering an array would disable codegen for the whole projection.
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in conditions.items())
    )
    return F.split(non_empty(reasons), ",").alias(REASONS_COLUMN)


def flag_missing_values(df: DataFrame, *columns: str) -> DataFrame:
    """Add the reject reason `no_<column>` for each of the given columns that is null."""
    return df.select(
        "*",
        build_reject_reasons({f"no_{column}": F.isnull(column) for column in columns}),
    )


def is_accepted() -> Column:
    return F.isnull(REASONS_COLUMN)
