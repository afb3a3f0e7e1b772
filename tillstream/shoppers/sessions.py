"""Sessionization of user events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    sequence,
    unix_micros,
    when,
)

from tillstream.functions.events import has, is_purchase, is_item_view
from tillstream.functions.time import (
    DAY,
    MINUTE,
    to_micros,
    period_number,
    shift_timestamp,
)

SESSION_GAP = 30 * MINUTE
COUNT_COLUMNS = ("event_count", "pv", "buys")
# Storage periods span 2**level days (1, 2, 4, ...). The top level is longer than any session.
PERIOD_LEVELS = 28


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than ``gap``."""
    return merge_sessions(build_partial_sessions(events, gap), gap)


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events into one partial session per user and time bucket of length ``gap``.

    A bucket is too short to contain a session boundary. This bounds the number of rows per user by
    the time range, even for very active users such as crawlers.
    """
    return (
        events.filter(has("user_id", "ts"))
        .groupBy("user_id", period_number("ts", gap).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("event_count"),
            count_if(is_item_view()).alias("pv"),
            count_if(is_purchase()).alias("buys"),
        )
        .drop("period")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each user's partial or complete sessions that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        col("first_ts") <= shift_timestamp(previous_end, gap), lit(False)
    )
    return (
        partial_sessions.withColumn("start", when(~is_same_session, col("first_ts")))
        .withColumn("first_ts", F.max("start").over(user_window))
        .groupBy("user_id", "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        )
    )


def storage_period() -> Column:
    """Return a session's partition key: the ID of the period in which it starts.

    Uses the shortest period length that exceeds the session's duration, so a session extends at
    most into the next period and only moves to longer periods as it grows.
    """
    duration_days = floor(
        (unix_micros("last_ts") - unix_micros("first_ts")) / to_micros(DAY)
    )
    level = when(duration_days == 0, 0).otherwise(length(F.bin(duration_days)))
    return _period_id(period_number("first_ts", DAY), level)


def find_affected_periods(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> list[int]:
    """Return the storage periods of all sessions that ``partial_sessions`` could extend or merge."""
    day_bounds = [
        period_number(ts, DAY)
        for ts in (shift_timestamp("first_ts", -gap), shift_timestamp("last_ts", gap))
    ]
    days = partial_sessions.select(
        explode(sequence(*day_bounds)).alias("day")
    ).distinct()
    day_levels = days.withColumn("level", explode(lit(list(range(PERIOD_LEVELS)))))
    period_id = _period_id(col("day"), col("level"))
    periods = day_levels.select(
        explode(array(period_id, period_id - PERIOD_LEVELS))
    ).distinct()
    return [period for (period,) in periods.collect()]


def _period_id(day: Column, level: Column) -> Column:
    return call_function("shiftright", day, level) * PERIOD_LEVELS + level
