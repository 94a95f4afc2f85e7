"""Timestamp parsing and date arithmetic.

The shop records wall-clock times, so everything here uses `timestamp_ntz` and `date` and is independent
of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, column
from tillworks.functions.nulls import non_empty, fill_null
from tillworks.functions.text import matches, trim

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
HH_MM_PATTERN = r"\d\d:\d\d"
HH_MM_SS_PATTERN = rf"{HH_MM_PATTERN}:\d\d"

_EPOCH = datetime(1970, 1, 1)

# Groups 1 to 3 capture an ISO date, 4 to 6 a month-first date, and 7 the time of day.
_TIMESTAMP_PATTERN = (
    r"(?U)\A\s*+(?:(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4}))"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2})?))?(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*+\z"
)
_ISO_REPLACEMENT = "$1$6-$2$4-$3$5 $7"


def time(text: ColumnOrName) -> Column:
    """Parse an ISO or month-first date with an optional time, truncated to seconds. Other input yields null.

    Any UTC offset is dropped without converting the time.
    """
    return (
        F.when(matches(text, f"{DATE_PATTERN}[T ]{HH_MM_SS_PATTERN}"), column(text))
        .when(
            F.rlike(text, F.lit(_TIMESTAMP_PATTERN)),
            F.regexp_replace(text, _TIMESTAMP_PATTERN, _ISO_REPLACEMENT),
        )
        .try_cast("timestamp_ntz")
    )


def time_or_epoch(text: ColumnOrName) -> Column:
    """Like `time`, but parse a string of up to ten digits as Unix epoch seconds in UTC."""
    epoch_timestamp = timestamp_literal(_EPOCH) + F.make_dt_interval(
        secs=trim(text).try_cast("bigint")
    )
    return F.when(matches(text, r"(?U)\s*[0-9]{1,10}\s*"), epoch_timestamp).otherwise(
        time(text)
    )


def exact_time(text: Column) -> Column:
    """Parse a timestamp strictly as yyyy-MM-ddTHH:mm:ss. Other input yields null."""
    return F.when(matches(text, f"{DATE_PATTERN}T{HH_MM_SS_PATTERN}"), text).try_cast(
        "timestamp_ntz"
    )


def exact_day(text: Column) -> Column:
    """Parse a date strictly as yyyy-MM-dd. Other input yields null."""
    return F.when(matches(text, DATE_PATTERN), text).try_cast("date")


def parse_date_and_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine yyyy-MM-dd and HH:mm form fields into a timestamp. An empty time defaults to midnight."""
    text = F.concat(date_text, F.lit(" "), fill_null(non_empty(time_text), "00:00"))
    return F.when(matches(text, f"{DATE_PATTERN} {HH_MM_PATTERN}"), text).try_cast(
        "timestamp_ntz"
    )


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def trunc_to_month(value: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(F.to_date(value), "month")


def trunc_to_week(value: ColumnOrName) -> Column:
    """Truncate to the Monday of the week."""
    return F.trunc(F.to_date(value), "week")


def format_time_of_day(value: Column, hours_ahead: int = 0) -> Column:
    """Format the time of day as HH:mm, shifted by `hours_ahead` and wrapping at midnight."""
    hour = F.pmod(F.hour(value) + hours_ahead, F.lit(24))
    return F.when(
        value.isNotNull(), F.format_string("%02d:%02d", hour, F.minute(value))
    )


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    return F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 DAY"))


def previous_month_start(day: date) -> date:
    """Return the first day of the previous month, relative to `day`."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)
