"""One-to-one reconciliation of payments and receipts in arrival order.

Each side waits for the other, and a match consumes both rows. A transaction has at most one pending
row, its latest, so a row can only match its immediate predecessor, and only if that row has not
already matched an earlier one. In a chain of matchable rows, every second row therefore completes a
match, so no iteration is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from tillstream.functions.events import has
from tillstream.functions.text import equals
from tillstream.functions.time import shift_timestamp
from tillstream.operators.timeline import Timeline, count_before, max_before, min_after
from tillstream.payments.matching import match_status
from tillstream.plans.lineage import materialize
from tillstream.plans.skew import KeySlices

ARRIVAL_COLUMNS = ("seq", "feed", "tx_id", "order_id", "pay_channel", "ts", "clock")


@dataclass(frozen=True)
class WaitTimeouts:
    """How far ``clock`` may advance past a pending payment or receipt before it expires."""

    payment: timedelta
    receipt: timedelta

    def deadline(self) -> Column:
        """Return the latest ``clock`` value at which a row can still be matched."""
        receipt_deadline = when(
            equals("feed", "receipt"), shift_timestamp("ts", self.receipt)
        )
        return receipt_deadline.otherwise(shift_timestamp("ts", self.payment))


def pair_arrivals(arrivals: DataFrame, timeouts: WaitTimeouts) -> DataFrame:
    """Return ``payment``, ``receipt``, ``deadline`` and ``is_last`` per match or unmatched row.

    ``arrivals`` must have the ``ARRIVAL_COLUMNS``, with ``clock`` as of each row's arrival. An
    unmatched row that is not the last of its transaction has expired or been superseded.
    """
    with_deadline = arrivals.withColumn("deadline", timeouts.deadline())
    slices = KeySlices(with_deadline, ["tx_id"], ["seq"])
    lagged = Timeline(with_deadline, ["tx_id"], ["seq"], slices).scan(
        position=count_before(),
        before=max_before(struct("seq", "feed", "deadline")),
        next_seq=min_after(col("seq")),
    )
    is_previous_expired = coalesce(col("before.deadline") < col("clock"), lit(False))
    can_match_previous = (
        has("tx_id", "before")
        & (col("before.feed") != col("feed"))
        & ~is_previous_expired
    )
    with_chain_head = materialize(
        lagged.withColumn("head", when(~can_match_previous, col("position")))
    )
    with_chain_start = Timeline(with_chain_head, ["tx_id"], ["seq"], slices).scan(
        start=max_before(col("head"))
    )
    matches_previous = (col("position") - coalesce("head", "start")) % 2 == 1
    arrival_struct = struct(*ARRIVAL_COLUMNS)
    is_receipt = equals("feed", "receipt")
    return (
        with_chain_start.groupBy(
            when(matches_previous, col("before.seq"))
            .otherwise(col("seq"))
            .alias("first")
        )
        .agg(
            F.max(when(~is_receipt, arrival_struct)).alias("payment"),
            F.max(when(is_receipt, arrival_struct)).alias("receipt"),
            F.max("deadline").alias("deadline"),
            bool_or(~has("tx_id", "next_seq")).alias("is_last"),
        )
        .drop("first")
    )


def pairs_to_outcomes(pairs: DataFrame) -> DataFrame:
    """Convert the output of :func:`pair_arrivals` to the common reconciliation schema."""
    return pairs.select(
        match_status(has("payment"), has("receipt")),
        coalesce("payment.tx_id", "receipt.tx_id").alias("tx_id"),
        col("payment.seq").alias("pay_seq"),
        "payment.order_id",
        col("payment.ts").alias("pay_ts"),
        col("receipt.seq").alias("receipt_seq"),
        "receipt.pay_channel",
        col("receipt.ts").alias("receipt_ts"),
    )


def unmatched_to_arrivals(unmatched: DataFrame) -> DataFrame:
    """Convert unmatched outcomes back to arrivals, to be processed ahead of a new batch."""
    return unmatched.select(
        coalesce("pay_seq", "receipt_seq").alias("seq"),
        when(has("pay_seq"), "order").otherwise("receipt").alias("feed"),
        "tx_id",
        "order_id",
        "pay_channel",
        coalesce("pay_ts", "receipt_ts").alias("ts"),
        lit(None).cast("timestamp").alias("clock"),
    )
