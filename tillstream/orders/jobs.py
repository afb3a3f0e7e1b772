"""Streaming jobs that track orders from creation to payment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tillstream.functions.events import has, is_order_created, is_order_paid
from tillstream.functions.text import equals
from tillstream.functions.time import MINUTE, ZERO_DURATION
from tillstream.orders.status import (
    PAYMENT_TIMEOUT,
    compute_case_statuses,
    compute_creation_outcomes,
    get_latest_order_states,
    assign_order_cases,
)
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import WatermarkProgress
from tillstream.streaming.inputs import read_feed_stream, read_table_stream
from tillstream.streaming.late_lines import ingest_lines
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, StreamJob, run_batches


@resumable("timeout")
def order_timeouts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    timeout: timedelta = PAYMENT_TIMEOUT,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Stream order files and classify each creation event as paid on time or timed out.

    Writes the ``paid``, ``timed_out``, ``quarantine`` and ``late`` tables. Late records are
    excluded from classification.
    """

    def process_batch(batch: MicroBatch) -> None:
        progress, events = _ingest_events(batch, disorder, drop_late=True)
        outcomes = compute_creation_outcomes(
            progress.with_recent("held_events", events, timeout), timeout
        )
        finalized = outcomes.filter(
            progress.just_passed(coalesce("pay_ts", "deadline"))
        )
        batch.route(
            finalized,
            paid=equals("status", "paid"),
            timed_out=equals("status", "timeout"),
        )

    return run_batches(
        read_feed_stream(spark, source, "order", run), process_batch, output, run
    )


@resumable("timeout", "grace")
def order_status(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    timeout: timedelta = PAYMENT_TIMEOUT,
    grace: timedelta = MINUTE,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Stream order files and classify orders as paid, paid late, timed out or never created.

    A creation event waits for its payment until ``grace`` after its deadline, and a payment waits
    ``grace`` for its creation event. The order's state is then evicted, and any later event opens a
    new case. Writes paid orders to ``paid`` and all other statuses to ``irregular``, along with the
    ``quarantine`` and ``late`` tables. Late records are still processed.
    """

    def process_batch(batch: MicroBatch) -> None:
        progress, events = _ingest_events(batch, disorder, drop_late=False)
        case_events = assign_order_cases(
            batch.with_carried("events", events), timeout, grace
        )
        is_closed = progress.has_passed("closed_ts")
        progress.carry("events", case_events.filter(~is_closed).select(events.columns))
        finalized = compute_case_statuses(case_events.filter(is_closed), timeout)
        batch.route(
            finalized,
            paid=equals("status", "paid"),
            irregular=~equals("status", "paid"),
        )

    return run_batches(
        read_feed_stream(spark, source, "order", run), process_batch, output, run
    )


@resumable()
def order_state(
    spark: SparkSession, source: str, output: str, *, run: Run = CATCH_UP
) -> Output:
    """Maintain each order's current state from typed order events, regardless of lateness.

    Upserts ``orders`` and writes rows with a null ``order_id`` or ``ts`` to ``incomplete``.
    """
    job = StreamJob(spark, output, run)
    events = read_table_stream(spark, source, "order_events")
    job.write("incomplete", events.filter(~has("order_id", "ts")))
    job.write("orders", get_latest_order_states(events), keys=["order_id"])
    return job.run()


def _ingest_events(
    batch: MicroBatch, disorder: timedelta, drop_late: bool
) -> tuple[WatermarkProgress, DataFrame]:
    progress, events = ingest_lines(batch, ["order"], disorder, drop_late=drop_late)
    relevant_events = events.filter(is_order_created() | is_order_paid())
    return progress, relevant_events.select("seq", "order_id", "event_type", "ts")
