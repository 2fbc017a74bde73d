"""UTC time arithmetic that does not depend on the session time zone.

Timestamps are turned into epoch microseconds or seconds once, and dates and
hours are derived from those numbers.  ``TIMESTAMP_NTZ`` columns are read as
UTC wall time.  Everything stays a built-in expression, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity (bigint)."""
    return F.floor(value / F.lit(divisor))


def epoch_micros(col: Column, dtype: T.DataType) -> Column:
    """Microseconds since 1970-01-01 UTC for a timestamp column.

    ``dtype`` is the column's type: ``TimestampNTZType`` is taken as UTC wall
    time, ``TimestampType`` is an instant already.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), col)
    return F.unix_micros(col)


def epoch_seconds(col: Column, dtype: T.DataType) -> Column:
    """Whole epoch seconds, dropping any fraction (floor)."""
    return floor_div(epoch_micros(col, dtype), MICROS_PER_SECOND)


def timestamp_of_micros(micros: Column) -> Column:
    """A ``TIMESTAMP`` (instant) from epoch microseconds."""
    return F.timestamp_micros(micros)


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """The UTC hour of day, 0 to 23, of epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def rounded_units(seconds: Column, unit_seconds: int) -> Column:
    """Seconds divided by a unit and rounded half up, as a double."""
    return F.round(seconds / F.lit(float(unit_seconds))).cast("double")
