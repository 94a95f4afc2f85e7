"""Numeric parsing and exact decimal arithmetic for money. Unparseable input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.functions.nulls import null_if_zero, fill_null, empty_if_null
from tillworks.functions.text import trimmed_match

MONEY_TYPE = "decimal(18,2)"
UNIT_PRICE_TYPE = "decimal(18,6)"

_INTEGER_PATTERN = r"[+-]?\d{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})?"
_INTEGER_DIGITS = 12


def _parse_decimal(text: ColumnOrName, scale: int) -> Column:
    return trimmed_match(text, _DECIMAL_PATTERN).try_cast(
        f"decimal({_INTEGER_DIGITS + scale},{scale})"
    )


def integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and up to 18 digits as a bigint. Decimals such as "1.0" yield null."""
    return trimmed_match(text, _INTEGER_PATTERN).cast("bigint")


def identifier(text: ColumnOrName) -> Column:
    """Parse an integer id. The shop uses 0 for a missing id, so 0 becomes null."""
    return null_if_zero(integer(text))


def amount(text: ColumnOrName) -> Column:
    """Parse a decimal below 10^12, rounding to two decimal places with ties away from zero."""
    return _parse_decimal(text, 2).cast(MONEY_TYPE)


def parse_amount_or_zero(text: ColumnOrName) -> Column:
    """Like `amount`, but return 0 for unparseable input."""
    return fill_null(amount(text), 0)


def unit_price(text: ColumnOrName) -> Column:
    """Like `amount`, but with the six decimal places that the shop stores for unit prices."""
    return _parse_decimal(text, 6)


def sum_amounts(texts: ColumnOrName) -> Column:
    """Sum the parseable amounts in an array, returning 0 if there are none."""
    total = F.aggregate(
        texts,
        F.lit(0).cast(MONEY_TYPE),
        lambda acc, text: (acc + parse_amount_or_zero(text)).cast(MONEY_TYPE),
    )
    return fill_null(total, 0)


def sum_integers(numbers: ColumnOrName) -> Column:
    """Sum an array as a bigint, treating nulls as 0."""
    return F.aggregate(
        empty_if_null(numbers),
        F.lit(0).cast("bigint"),
        lambda acc, number: acc + fill_null(number, 0),
    )


def sum_money(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum as `MONEY_TYPE`, or 0 if there are no non-null values."""
    return fill_null(F.sum(value), 0).cast(MONEY_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide to two decimal places, returning null on division by zero or overflow."""
    return F.try_divide(dividend.cast("decimal(24,2)"), divisor).try_cast(MONEY_TYPE)


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, to two decimal places."""
    return safe_divide(part.cast("decimal(21,2)") * 100, total)
