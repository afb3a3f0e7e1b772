"""Streaming jobs that emit warnings for repeated login failures.

All jobs append to the ``warnings`` table. Event-time jobs use ``disorder`` as the watermark delay
and record logins that arrive behind the watermark in the ``late`` table. The streak jobs drop late
logins. The others still process them, but never retract a warning.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, unix_micros

from tillstream.functions.events import is_login_failure
from tillstream.functions.time import (
    DAY,
    ZERO_DURATION,
    SECOND,
    to_micros,
    shift_timestamp,
)
from tillstream.logins import rules
from tillstream.operators.lateness import with_arrival_watermark
from tillstream.operators.timeline import Timeline
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import MAX_EVENT_TIME, WatermarkProgress
from tillstream.streaming.inputs import read_feed_stream, read_table_stream
from tillstream.streaming.late_lines import ingest_lines
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches

LOGIN_WATERMARK_DELAY = 3 * SECOND

Rule = Callable[[DataFrame], DataFrame]


@resumable("failures", "duration")
def login_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    failures: int = rules.BURST_MIN_FAILURES,
    duration: timedelta = rules.BURST_DURATION,
    disorder: timedelta = LOGIN_WATERMARK_DELAY,
    run: Run = CATCH_UP,
) -> Output:
    """Stream login files and warn on uninterrupted bursts of failures within ``duration``."""

    def process_batch(batch: MicroBatch) -> None:
        progress, logins = _ingest_logins(batch, disorder)
        buffered_logins = batch.with_carried("logins", logins)
        burst_events = batch.cache(
            rules.assign_failure_bursts(buffered_logins, duration)
        )
        is_closed = progress.has_passed("opened_ts", duration)
        batch.append(
            "warnings",
            rules.detect_failure_bursts(
                burst_events.filter(is_closed), failures, duration
            ),
        )
        # Evict closed bursts in full so that later bursts keep the same start when recomputed.
        open_bursts = burst_events.filter(~is_closed).select(*buffered_logins.columns)
        recent_non_failures = buffered_logins.filter(
            ~is_login_failure() & ~progress.has_passed("ts", duration)
        )
        progress.carry("logins", open_bursts.union(recent_non_failures))

    return run_batches(
        read_feed_stream(spark, source, "login", run), process_batch, output, run
    )


@resumable("within")
def login_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    within: timedelta = rules.PAIR_TIME_LIMIT,
    disorder: timedelta = LOGIN_WATERMARK_DELAY,
    run: Run = CATCH_UP,
) -> Output:
    """Stream login files and warn on two consecutive failures less than ``within`` apart."""
    rule = partial(rules.failure_pairs, within=within)

    def process_batch(batch: MicroBatch) -> None:
        _write_warnings(*_ingest_logins(batch, disorder), rule, within)

    return run_batches(
        read_feed_stream(spark, source, "login", run), process_batch, output, run
    )


@resumable("failures", "within")
def login_streaks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    failures: int = rules.STREAK_FAILURES,
    within: timedelta = rules.STREAK_TIME_LIMIT,
    disorder: timedelta = LOGIN_WATERMARK_DELAY,
    run: Run = CATCH_UP,
) -> Output:
    """Stream login files and warn on each failure streak that spans less than ``within``."""
    rule = partial(rules.failure_streaks, failures=failures, within=within)

    def process_batch(batch: MicroBatch) -> None:
        _write_warnings(*_ingest_logins(batch, disorder, drop_late=True), rule, within)

    return run_batches(
        read_feed_stream(spark, source, "login", run), process_batch, output, run
    )


@resumable("failures", "within")
def timely_login_streaks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    failures: int = rules.STREAK_FAILURES,
    within: timedelta = rules.STREAK_TIME_LIMIT,
    disorder: timedelta = LOGIN_WATERMARK_DELAY,
    run: Run = CATCH_UP,
) -> Output:
    """Warn on failure streaks in typed login events, using a per-row watermark.

    A login is late if an earlier arrival is at least ``disorder`` ahead of it in event time, even
    within a batch. Processing a backlog therefore produces the same warnings as a live run.
    """
    rule = partial(rules.failure_streaks, failures=failures, within=within)

    def process_batch(batch: MicroBatch) -> None:
        progress = WatermarkProgress.of(batch, batch.rows, disorder=disorder)
        min_watermark = progress.previous_watermark()
        watermarked = batch.cache(
            with_arrival_watermark(batch.rows, disorder, at_least=min_watermark)
        )
        is_late = coalesce(col("ts") <= col("watermark"), lit(False))
        batch.append("late", watermarked.filter(is_late).drop("watermark"))
        _write_warnings(
            progress, watermarked.filter(~is_late).drop("watermark", "ip"), rule, within
        )

    logins = rules.known_logins(read_table_stream(spark, source, "login_events"))
    return run_batches(logins, process_batch, output, run)


@resumable("within")
def instant_login_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    within: timedelta = rules.PAIR_TIME_LIMIT,
    run: Run = CATCH_UP,
) -> Output:
    """Warn as soon as a second consecutive failure arrives in typed login events.

    Logins are processed in arrival order, so a second failure with an earlier timestamp always
    matches. Each batch upserts its last login per user into the ``last_logins`` table.
    """

    def process_batch(batch: MicroBatch) -> None:
        previous_logins = _read_previous_logins(batch, within)
        combined_logins = (
            batch.rows if previous_logins is None else batch.rows.union(previous_logins)
        )
        lagged = Timeline(combined_logins, ["user_id"], ["seq"]).lag(
            ["seq", "ts", "failed"]
        )
        is_within_limit = col("ts") < shift_timestamp("lag_1.ts", within)
        warnings = lagged.filter(
            col("failed") & col("lag_1.failed") & is_within_limit
        ).select(
            "user_id",
            col("lag_1.seq").alias("first_seq"),
            col("seq").alias("last_seq"),
            col("lag_1.ts").alias("first_fail_ts"),
            col("ts").alias("last_fail_ts"),
            rules.pair_message(within).alias("msg"),
        )
        batch.append("warnings", warnings)
        last_logins = batch.rows.groupBy("user_id").agg(
            F.max("seq").alias("seq"),
            max_by("ts", "seq").alias("ts"),
            max_by("failed", "seq").alias("failed"),
        )
        watermark = WatermarkProgress.of(
            batch, batch.rows, disorder=ZERO_DURATION
        ).current
        clock_values = {"clock": watermark, "clock_day": watermark // to_micros(DAY)}
        state_updates = last_logins.withColumns(
            {name: lit(clock_values[name]).cast("bigint") for name in clock_values}
        )
        batch.upsert("last_logins", state_updates, ["user_id"], period="clock_day")

    logins = rules.known_logins(read_table_stream(spark, source, "login_events"))
    login_outcomes = logins.select(
        "user_id", "seq", "ts", is_login_failure().alias("failed")
    )
    return run_batches(login_outcomes, process_batch, output, run)


def _read_previous_logins(batch: MicroBatch, within: timedelta) -> DataFrame | None:
    """Read the last stored login of each user with a failure in this batch, if it can start a pair.

    Such a login is less than ``within`` older than the batch's earliest failure. Its stored
    ``clock`` is therefore past that cutoff, as is that of every later arrival, so older state can
    be pruned from the read.
    """
    if batch.number == 0:
        return None
    failures = batch.rows.filter("failed")
    min_failure_micros = failures.agg(
        coalesce(F.min(unix_micros("ts")), lit(MAX_EVENT_TIME))
    ).first()[0]
    cutoff = min_failure_micros - to_micros(within)
    is_recent = (col("clock_day") >= cutoff // to_micros(DAY)) & (col("clock") > cutoff)
    return batch.earlier("last_logins", failures, ["user_id"], is_recent).select(
        failures.columns
    )


def _ingest_logins(
    batch: MicroBatch, disorder: timedelta, drop_late: bool = False
) -> tuple[WatermarkProgress, DataFrame]:
    progress, logins = ingest_lines(batch, ["login"], disorder, drop_late=drop_late)
    return progress, logins.select("seq", "user_id", "event_type", "ts")


def find_finalized_streaks(
    progress: WatermarkProgress, logins: DataFrame, rule: Rule, within: timedelta
) -> DataFrame:
    """Return streaks that the watermark has finalized and that no earlier batch has emitted."""
    streaks = rule(progress.with_recent("held_logins", logins, within))
    finalized = streaks.filter(progress.has_passed("last_fail_ts"))
    processed_logins = progress.held(
        "held_logins", progress.previous - to_micros(within), progress.previous - 1
    )
    if processed_logins is None:
        return finalized
    return finalized.join(rule(processed_logins), "first_seq", "left_anti").select(
        finalized.columns
    )


def _write_warnings(
    progress: WatermarkProgress, logins: DataFrame, rule: Rule, within: timedelta
) -> None:
    warnings = find_finalized_streaks(progress, logins, rule, within).drop("fail_count")
    progress.batch.append("warnings", warnings)
