"""Time bucketing. Days and hours are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from gramloom.functions.numbers import integer_quotient

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_to(value: Column, step: int) -> Column:
    return value - pmod(value, step)


def decade_of(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return _floor_to(year, 10)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = integer_quotient(
        _floor_to(unix_micros(timestamp), MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_to(unix_micros(timestamp), MICROS_PER_HOUR))
