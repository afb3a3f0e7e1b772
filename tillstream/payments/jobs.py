"""Streaming jobs that reconcile payments from the order feed against the receipt feed.

``source`` provides the order records, and also the receipt records unless ``receipt_source`` is
given. Text input requires a separate source for each feed. The watermark follows the slower feed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from tillstream.functions.events import has, is_order_paid
from tillstream.functions.text import equals
from tillstream.functions.time import (
    HOUR,
    ZERO_DURATION,
    to_micros,
    period_number,
    shift_timestamp,
)
from tillstream.operators.joins import TimeRange
from tillstream.payments.instant import (
    ARRIVAL_COLUMNS,
    WaitTimeouts,
    unmatched_to_arrivals,
    pairs_to_outcomes,
    pair_arrivals,
)
from tillstream.payments.matching import (
    RECEIPT_TIME_RANGE,
    find_matching_pairs,
    find_unmatched,
    with_match_status,
)
from tillstream.plans.lineage import materialize
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import (
    MIN_EVENT_TIME,
    MAX_EVENT_TIME,
    WatermarkProgress,
    in_hour_partitions,
)
from tillstream.streaming.inputs import read_feed_stream, quarantine
from tillstream.streaming.late_lines import ingest_lines, with_clock
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches

FEEDS = ("order", "receipt")
OUTCOME_KEYS = ("pay_seq", "receipt_seq")


@resumable("before", "after")
def match_payments(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    receipt_source: str | None = None,
    before: timedelta = RECEIPT_TIME_RANGE.before,
    after: timedelta = RECEIPT_TIME_RANGE.after,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Join each payment to its transaction's receipts in ``[ts - before, ts + after]``.

    Writes each pair to ``matched`` as soon as both sides have arrived. Also writes ``quarantine``
    and ``late``. Late records are excluded from the join.
    """
    time_range = TimeRange(before, after)

    def process_batch(batch: MicroBatch) -> None:
        payments, receipts = _ingest_sides(batch, time_range, disorder, drop_late=True)
        batch.append("matched", _find_new_matches(payments, receipts))

    return _run_on_both_feeds(spark, source, receipt_source, process_batch, output, run)


@resumable("before", "after")
def reconcile_payments(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    receipt_source: str | None = None,
    before: timedelta = RECEIPT_TIME_RANGE.before,
    after: timedelta = RECEIPT_TIME_RANGE.after,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Reconcile payments and receipts, writing matched pairs and unmatched rows from both sides.

    Writes each pair to ``matched`` as soon as both sides have arrived, and a row with no match to
    ``unmatched_payments`` or ``unmatched_receipts`` once the watermark passes its deadline. Also
    writes ``quarantine`` and ``late``. Late records are still matched against the rows that are
    within the time range of the watermark.
    """
    time_range = TimeRange(before, after)

    def process_batch(batch: MicroBatch) -> None:
        payments, receipts = _ingest_sides(batch, time_range, disorder, drop_late=False)
        outcomes = _find_new_matches(payments, receipts).unionByName(
            _find_new_unmatched(payments, receipts)
        )
        _route_outcomes(batch, with_match_status(outcomes))

    return _run_on_both_feeds(spark, source, receipt_source, process_batch, output, run)


@resumable("payment_wait", "receipt_wait")
def reconcile_instantly(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    receipt_source: str | None = None,
    payment_wait: timedelta = RECEIPT_TIME_RANGE.after,
    receipt_wait: timedelta = RECEIPT_TIME_RANGE.before,
    run: Run = CATCH_UP,
) -> Output:
    """Match each arriving payment or receipt one-to-one with the other side's pending row.

    A row stays pending until the watermark passes its deadline, or until a newer row with the same
    side and transaction replaces it. Writes ``matched``, ``unmatched_payments``,
    ``unmatched_receipts`` and ``quarantine``, and upserts ``waiting``. Pending rows do not expire
    when the input ends.
    """
    timeouts = WaitTimeouts(payment_wait, receipt_wait)

    def process_batch(batch: MicroBatch) -> None:
        events = quarantine(batch)
        feeds = [events.filter(equals("feed", feed)) for feed in FEEDS]
        progress = WatermarkProgress.of(batch, *feeds, disorder=ZERO_DURATION)
        arrivals = with_clock(events, FEEDS, progress.clocks).filter(
            _is_receipt() | is_order_paid()
        )
        arrivals = arrivals.select(*ARRIVAL_COLUMNS)
        previous_pending = None
        if batch.number > 0:
            previous_pending = batch.cache(
                _read_affected_pending(progress, arrivals, timeouts)
            )
            arrivals = arrivals.unionByName(unmatched_to_arrivals(previous_pending))
        pairs = materialize(pair_arrivals(batch.cache(arrivals), timeouts))
        is_pending = (
            col("is_last")
            & ~has("payment", "receipt")
            & ~progress.has_passed("deadline")
        )
        hour = period_number(coalesce("pay_ts", "receipt_ts"), HOUR)
        pending = pairs_to_outcomes(pairs.filter(is_pending)).withColumn(
            "status", lit("waiting")
        )
        batch.replace(
            "waiting",
            previous_pending,
            pending.withColumn("hour", hour),
            OUTCOME_KEYS,
            "hour",
        )
        _route_outcomes(batch, pairs_to_outcomes(pairs.filter(~is_pending)))

    no_drain_config = replace(run, drain=False)
    return _run_on_both_feeds(
        spark, source, receipt_source, process_batch, output, no_drain_config
    )


def _read_affected_pending(
    progress: WatermarkProgress, arrivals: DataFrame, timeouts: WaitTimeouts
) -> DataFrame:
    """Read the pending rows of transactions that have a new or expiring row in this batch."""
    min_ts = progress.previous - to_micros(max(timeouts.payment, timeouts.receipt))
    candidates = unmatched_to_arrivals(
        progress.batch.history("waiting").filter(
            in_hour_partitions(min_ts, progress.current)
        )
    )
    affected = arrivals.unionByName(
        candidates.filter(progress.just_passed(timeouts.deadline()))
    )
    return progress.batch.earlier(
        "waiting", affected, ["tx_id"], in_hour_partitions(min_ts, MAX_EVENT_TIME)
    )


def _route_outcomes(batch: MicroBatch, outcomes: DataFrame) -> None:
    batch.route(
        outcomes,
        matched=equals("status", "matched"),
        unmatched_payments=equals("status", "unmatched_pay"),
        unmatched_receipts=equals("status", "unmatched_receipt"),
    )


def _is_receipt() -> Column:
    return equals("feed", "receipt")


@dataclass(frozen=True)
class _JoinSide:
    """One side of the join: a batch's ``new`` rows and the state ``table`` of earlier rows."""

    progress: WatermarkProgress
    table: str
    new: DataFrame
    #: Time range of matching rows on the other side, relative to a row on this side.
    reach: TimeRange

    def held(self, start: int, end: int) -> DataFrame:
        """Return the unexpired state rows between ``start`` and ``end``, in epoch microseconds."""
        start = max(start, self.progress.previous - to_micros(self.reach.length))
        state_df = self.progress.held(self.table, start, end)
        return self.new.limit(0) if state_df is None else state_df

    def held_near(self, other: _JoinSide) -> DataFrame:
        """Return the state rows that could match the other side's new rows."""
        ts_micros = unix_micros("ts")
        min_ts, max_ts = other.new.agg(F.min(ts_micros), F.max(ts_micros)).first()
        if min_ts is None:
            return self.new.limit(0)
        return self.held(
            min_ts - to_micros(other.reach.before),
            max_ts + to_micros(other.reach.after),
        )

    def around_watermark(self) -> DataFrame:
        """Return the rows that expire in this batch and those that could match an expiring row."""
        return self.new.union(self.held(MIN_EVENT_TIME, self.progress.current))


def _ingest_sides(
    batch: MicroBatch, time_range: TimeRange, disorder: timedelta, drop_late: bool
) -> tuple[_JoinSide, _JoinSide]:
    is_relevant = _is_receipt() | is_order_paid()
    progress, events = ingest_lines(
        batch, FEEDS, disorder, reads=is_relevant, drop_late=drop_late
    )
    events = events.drop("clock", "watermark")
    payments = _JoinSide(
        progress, "waiting_payments", events.filter(~_is_receipt()), time_range
    )
    receipts = _JoinSide(
        progress,
        "waiting_receipts",
        events.filter(_is_receipt()),
        time_range.mirrored(),
    )
    for side in (payments, receipts):
        progress.hold(side.table, side.new, time_range.length)
    return payments, receipts


def _find_new_matches(payments: _JoinSide, receipts: _JoinSide) -> DataFrame:
    """Return the matching pairs where at least one side arrived in this batch."""
    if payments.progress.batch.number == 0:
        return find_matching_pairs(payments.new, receipts.new, payments.reach)
    candidate_receipts = receipts.new.union(receipts.held_near(payments))
    earlier_payment_matches = find_matching_pairs(
        payments.held_near(receipts), receipts.new, payments.reach
    )
    return find_matching_pairs(
        payments.new, candidate_receipts, payments.reach
    ).unionByName(earlier_payment_matches)


def _find_new_unmatched(payments: _JoinSide, receipts: _JoinSide) -> DataFrame:
    """Return the unmatched rows that expired in this batch or had already expired on arrival."""
    progress = payments.progress
    time_range = payments.reach
    deadline = coalesce(
        shift_timestamp("pay_ts", time_range.after),
        shift_timestamp("receipt_ts", time_range.before),
    )
    unmatched = find_unmatched(
        payments.around_watermark(), receipts.around_watermark(), time_range
    )
    if progress.is_backlog:
        return unmatched.filter(progress.has_passed(deadline))
    new_seqs = payments.new.select("seq").union(receipts.new.select("seq"))
    flagged = unmatched.join(
        new_seqs, coalesce("pay_seq", "receipt_seq") == col("seq"), "left"
    )
    is_due = progress.just_passed(deadline) | (
        has("seq") & progress.had_passed(deadline)
    )
    return flagged.filter(is_due).drop("seq")


def _run_on_both_feeds(
    spark: SparkSession,
    source: str,
    receipt_source: str | None,
    process_batch: Callable[[MicroBatch], None],
    output: str,
    run: Run,
) -> Output:
    if receipt_source is None and run.input_format == "text":
        raise ValueError("text input needs a separate receipt_source")
    orders = read_feed_stream(spark, source, "order", run)
    receipts = read_feed_stream(spark, receipt_source or source, "receipt", run)
    return run_batches(
        orders.unionByName(receipts, allowMissingColumns=True),
        process_batch,
        output,
        run,
    )
