"""One-to-one reconciliation, where each payment and receipt is matched at most once.

Payments are processed in time order, and each consumes the earliest matching receipt still
available. A transaction's receipts therefore form a FIFO queue: a receipt is enqueued when its
matching time range starts, and dequeued when it is consumed or expires. The only state is the
dequeue count, so matching is a fold that runs in parallel even for one very large transaction.
"""

from __future__ import annotations

from datetime import timedelta
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from tillstream.functions.events import has
from tillstream.functions.time import ZERO_DURATION, shift_timestamp
from tillstream.operators.folds import with_state_before
from tillstream.operators.joins import TimeRange
from tillstream.operators.timeline import Timeline, count_before
from tillstream.payments.matching import (
    RECEIPT_TIME_RANGE,
    has_transaction_id,
    match_status,
)
from tillstream.plans.lineage import materialize

UNBOUNDED = 2**62


class _QueueEventType(IntEnum):
    """Queue event types, in processing order for events with the same timestamp."""

    JOINS = 0
    PAYS = 1
    EXPIRES = 2

    def applies(self) -> Column:
        return col("kind") == self.value


def reconcile_one_to_one(
    payments: DataFrame, receipts: DataFrame, time_range: TimeRange = RECEIPT_TIME_RANGE
) -> DataFrame:
    """Return every payment and receipt exactly once, either in a matched pair or as unmatched."""
    payments = payments.select("tx_id", "seq", "order_id", "ts")
    receipts = receipts.select(
        "tx_id", "seq", lit(None).cast("bigint").alias("order_id"), "ts"
    )
    is_matchable = has_transaction_id() & has("ts")
    steps = materialize(
        _build_queue_steps(
            payments.filter(is_matchable), receipts.filter(is_matchable), time_range
        )
    )
    queue = with_state_before(steps, ["tx_id"], _DequeueCountFold())

    head_index = when(col("state") < col("joined"), col("state") + 1)
    # When the queue is empty, give each payment a distinct out-of-range index to avoid join skew.
    indexed_payments = queue.filter(_QueueEventType.PAYS.applies()).select(
        "tx_id",
        col("seq").alias("pay_seq"),
        "order_id",
        coalesce(head_index, -col("position")).alias("place"),
    )
    indexed_receipts = steps.filter(_QueueEventType.EXPIRES.applies()).select(
        "tx_id", col("seq").alias("receipt_seq"), (col("expired") + 1).alias("place")
    )
    unmatchable_payments = payments.filter(~is_matchable).withColumnRenamed(
        "seq", "pay_seq"
    )
    unmatchable_receipts = receipts.filter(~is_matchable).withColumnRenamed(
        "seq", "receipt_seq"
    )
    status = match_status(has("pay_seq"), has("receipt_seq"))
    return (
        indexed_payments.join(indexed_receipts, ["tx_id", "place"], "full")
        .unionByName(unmatchable_payments, allowMissingColumns=True)
        .unionByName(unmatchable_receipts, allowMissingColumns=True)
        .select(status, "tx_id", "pay_seq", "order_id", "receipt_seq")
    )


def _build_queue_steps(
    payments: DataFrame, receipts: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Build payment and expiry steps, with counts of prior ``joined`` and ``expired`` receipts."""

    def to_queue_events(
        df: DataFrame, event_type: _QueueEventType, offset: timedelta
    ) -> DataFrame:
        return df.withColumns(
            {"kind": lit(event_type.value), "ts": shift_timestamp("ts", offset)}
        )

    queue_events = (
        to_queue_events(receipts, _QueueEventType.JOINS, -time_range.after)
        .union(to_queue_events(payments, _QueueEventType.PAYS, ZERO_DURATION))
        .union(to_queue_events(receipts, _QueueEventType.EXPIRES, time_range.before))
    )
    with_counts = Timeline(queue_events, ["tx_id"], ["ts", "kind", "seq"]).scan(
        joined=count_before(_QueueEventType.JOINS.applies()),
        expired=count_before(_QueueEventType.EXPIRES.applies()),
        position=count_before(~_QueueEventType.JOINS.applies()),
    )
    dequeue_one = _DequeueCountFold.step(lit(1), lit(0), col("joined"))
    drop_expired = _DequeueCountFold.step(lit(0), col("expired") + 1, lit(UNBOUNDED))
    step = when(_QueueEventType.PAYS.applies(), dequeue_one).otherwise(drop_expired)
    return (
        with_counts.filter(~_QueueEventType.JOINS.applies())
        .withColumn("step", step)
        .drop("ts")
    )


class _DequeueCountFold:
    """Fold that counts dequeued receipts. Each step adds to the count, then clamps it."""

    @staticmethod
    def step(increment: Column, low: Column, high: Column) -> Column:
        return struct(increment, low, high).cast(
            "struct<add: bigint, low: bigint, high: bigint>"
        )

    def start(self) -> Column:
        return lit(0).cast("bigint")

    def apply(self, state: Column, step: Column) -> Column:
        return least(greatest(state + step["add"], step["low"]), step["high"])

    def combine(self, first: Column, second: Column) -> Column:
        low = self.apply(first["low"], second)
        high = self.apply(first["high"], second)
        return self.step(first["add"] + second["add"], low, high)
