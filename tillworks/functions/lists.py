"""Column expressions for arrays nested in a document."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.functions.nulls import fill_null, empty_if_null


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once per row however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def transform_or_empty(
    values: ColumnOrName, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to every element. A null array yields an empty array."""
    return empty_if_null(F.transform(values, lambda value: func(value)))


def select_struct_fields(array_col: str, *fields: str) -> Column:
    """Project an array of structs to the given fields, so the scan can prune the others."""
    return F.arrays_zip(*(f"{array_col}.{field}" for field in fields))


def with_positions(values: ColumnOrName) -> Column:
    """Wrap each element in a struct of its 1-based `position` and `item`. A null array yields an empty array."""
    return empty_if_null(
        F.transform(
            values,
            lambda item, index: F.struct(
                (index + 1).alias("position"), item.alias("item")
            ),
        )
    )


def first_where(values: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies the predicate, or null."""
    return F.get(F.filter(values, predicate), 0)


def contains_value(values: ColumnOrName, value: object) -> Column:
    """Return whether the array contains the value. Never null."""
    return fill_null(F.array_contains(values, value), False)


def keys_where_true(conditions: Mapping[object, Column]) -> Column:
    """Return an array of the keys whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(
            *(F.when(condition, F.lit(key)) for key, condition in conditions.items())
        )
    )
