"""Helpers for the shop's missing-value representations: null, empty string, id 0 and null array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, column


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with the literal `default`."""
    return F.ifnull(value, F.lit(default))


def null_if(value: ColumnOrName, sentinel: object) -> Column:
    """Replace values equal to `sentinel` with null."""
    # Spark's nullif adds an extra projection, which prevents nested column pruning below it.
    value = column(value)
    return F.when(value != sentinel, value)


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null, without trimming."""
    return null_if(text, "")


def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*map(non_empty, texts))


def null_if_zero(number: ColumnOrName) -> Column:
    """Replace 0 with null."""
    return null_if(number, 0)


def empty_if_null(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.ifnull(values, F.array())
