"""Rules that detect repeated login failures per user.

Each rule expects logins with a non-null user and timestamp, and returns ``user_id``,
``first_seq``, ``first_fail_ts``, ``last_fail_ts``, ``fail_count`` and ``msg``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from tillstream.functions.events import has, is_login_failure
from tillstream.functions.time import SECOND
from tillstream.operators.patterns import assign_bursts, aggregate_bursts, find_streaks
from tillstream.operators.timeline import EVENT_ORDER
from tillstream.plans.skew import KeySlices

BURST_DURATION = 2 * SECOND
BURST_MIN_FAILURES = 2
PAIR_TIME_LIMIT = 2 * SECOND
STREAK_FAILURES = 3
STREAK_TIME_LIMIT = 5 * SECOND

# Exact warning message templates.
BURST_MESSAGE = "login fail in {seconds:g}s for%dtimes"
PAIR_MESSAGE = "login fail 2 times in {seconds:g}s"
STREAK_MESSAGE = "login fail"

_ALERT_COLUMN_RENAMES = {
    "first_ts": "first_fail_ts",
    "last_ts": "last_fail_ts",
    "cnt": "fail_count",
}


def known_logins(logins: DataFrame) -> DataFrame:
    """Filter to logins with a non-null ``user_id`` and ``ts``."""
    return logins.filter(has("user_id", "ts"))


def failure_pairs(logins: DataFrame, within: timedelta = PAIR_TIME_LIMIT) -> DataFrame:
    """Find pairs of consecutive failures strictly less than ``within`` apart."""
    pairs = find_streaks(logins, ["user_id"], is_login_failure(), {2: within})
    return _format_warnings(pairs, pair_message(within))


def failure_streaks(
    logins: DataFrame,
    failures: int = STREAK_FAILURES,
    within: timedelta = STREAK_TIME_LIMIT,
) -> DataFrame:
    """Find streaks of ``failures`` consecutive failures spanning strictly less than ``within``."""
    streaks = find_streaks(logins, ["user_id"], is_login_failure(), {failures: within})
    return _format_warnings(streaks, lit(STREAK_MESSAGE))


def assign_failure_bursts(
    logins: DataFrame,
    duration: timedelta = BURST_DURATION,
    slices: KeySlices | None = None,
) -> DataFrame:
    """Assign each failure to a burst, producing the input for :func:`detect_failure_bursts`."""
    projected = logins.select("seq", "user_id", "event_type", "ts")
    return assign_bursts(projected, ["user_id"], is_login_failure(), duration, slices)


def detect_failure_bursts(
    burst_events: DataFrame,
    failures: int = BURST_MIN_FAILURES,
    duration: timedelta = BURST_DURATION,
) -> DataFrame:
    """Return bursts of at least ``failures`` failures that no other login interrupted."""
    message = format_string(
        BURST_MESSAGE.format(seconds=duration.total_seconds()), "cnt"
    )
    return _format_warnings(
        aggregate_bursts(burst_events, ["user_id"], failures), message
    )


def build_all_alerts(logins: DataFrame) -> DataFrame:
    """Union the alerts of the ``pair``, ``triple`` and ``burst`` rules, labeled by ``kind``."""
    valid_logins = known_logins(logins)
    slices = KeySlices(valid_logins, ["user_id"], EVENT_ORDER)
    time_limits = {2: PAIR_TIME_LIMIT, STREAK_FAILURES: STREAK_TIME_LIMIT}
    streak_alerts = find_streaks(
        valid_logins, ["user_id"], is_login_failure(), time_limits, slices
    ).select(when(col("cnt") == 2, "pair").otherwise("triple").alias("kind"), "*")
    burst_alerts = aggregate_bursts(
        assign_failure_bursts(valid_logins, slices=slices),
        ["user_id"],
        BURST_MIN_FAILURES,
    )
    alerts = streak_alerts.unionByName(burst_alerts.withColumn("kind", lit("burst")))
    return alerts.withColumnsRenamed(_ALERT_COLUMN_RENAMES)


def pair_message(within: timedelta) -> Column:
    """Return the warning message for a failure pair as a literal column."""
    return lit(PAIR_MESSAGE.format(seconds=within.total_seconds()))


def _format_warnings(matches: DataFrame, message: Column) -> DataFrame:
    return matches.withColumn("msg", message).withColumnsRenamed(_ALERT_COLUMN_RENAMES)
