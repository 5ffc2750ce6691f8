"""Date and time expressions for ``timestamp_ntz`` data, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
EPOCH = date(1970, 1, 1)


def ntz_literal(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def ntz_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch seconds, treating every day as 24 hours."""
    return (F.col(timestamp_col) - ntz_literal(EPOCH)).cast("bigint")


def ntz_to_instant(timestamp_col: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, since watermarks accept only instants."""
    return F.timestamp_seconds(ntz_epoch_seconds(timestamp_col))


def instant_to_ntz(instant: Column | str) -> Column:
    """Convert an instant to ``timestamp_ntz`` in UTC; the inverse of ``ntz_to_instant``."""
    return ntz_literal(EPOCH) + F.unix_seconds(instant).cast("interval second")


def time_bucket(seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``seconds``."""
    return F.floor(seconds / bucket_seconds)


def production_week(date_col: str) -> Column:
    """Return the Monday that labels a date's production week (Sunday to Saturday)."""
    return F.date_add(date_col, 2 - F.dayofweek(date_col))


def month_start(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.col(date_col).cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
