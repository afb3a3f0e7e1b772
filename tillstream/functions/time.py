"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

ZERO_DURATION = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark timestamps."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact floor division, including for negative values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift ``ts`` by elapsed time. Adding an interval would be subject to daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def period_number(ts: Column | str, length: timedelta) -> Column:
    """Return the number of whole periods of ``length`` between the epoch and ``ts``."""
    return floor_div(unix_micros(ts), to_micros(length))


def period_start(ts: Column | str, length: timedelta) -> Column:
    """Return the inclusive start of the epoch-aligned period containing ``ts``."""
    return timestamp_micros(period_number(ts, length) * to_micros(length))


def period_end(ts: Column | str, length: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned period containing ``ts``."""
    return timestamp_micros((period_number(ts, length) + 1) * to_micros(length))


def utc_date(ts: Column | str) -> Column:
    """Return the date of ``ts`` in UTC."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the hour of ``ts`` in UTC, from 0 to 23."""
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def local_date(ts: Column | str, zone: str) -> Column:
    """Return the date of ``ts`` in ``zone``, a region name or an offset such as ``+08:00``."""
    return utc_date(from_utc_timestamp(ts, zone))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` in UTC as ``2025-03-13 11:05:00.0``, always with fractional seconds."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    text = timestamp_add("MICROSECOND", unix_micros(ts), epoch).cast("string")
    return when(text.contains("."), text).otherwise(concat(text, lit(".0")))
