"""Match payments to receipts by transaction ID and time range.

A receipt matches a payment if both have the same non-null, non-empty ``tx_id`` and the receipt's
timestamp is within the time range around the payment's timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, lit, when

from tillstream.functions.events import has
from tillstream.functions.time import SECOND, to_interval_string
from tillstream.operators.joins import TimeRange, salted_inner_join
from tillstream.operators.timeline import Timeline, max_before, min_after

RECEIPT_TIME_RANGE = TimeRange(before=3 * SECOND, after=5 * SECOND)


def has_transaction_id() -> Column:
    """Return whether a row's ``tx_id`` is neither null nor empty."""
    return has("tx_id") & (col("tx_id") != "")


def match_status(has_payment: Column, has_receipt: Column) -> Column:
    """Return ``matched``, ``unmatched_pay`` or ``unmatched_receipt`` based on the sides present."""
    status = when(~has_receipt, "unmatched_pay").when(~has_payment, "unmatched_receipt")
    return status.otherwise("matched").alias("status")


def find_matching_pairs(
    payments: DataFrame, receipts: DataFrame, time_range: TimeRange = RECEIPT_TIME_RANGE
) -> DataFrame:
    """Join each payment to every matching receipt, for two tables or two watermarked streams.

    The join key includes a time bucket to reduce skew when many rows share a placeholder ID.
    """
    left = _select_payment_columns(payments.filter(has_transaction_id()))
    left = left.withColumn("bucket", explode(time_range.buckets_around("pay_ts")))
    right = _select_receipt_columns(receipts.filter(has_transaction_id()))
    right = right.withColumn("bucket", time_range.bucket("receipt_ts"))
    joined = salted_inner_join(left, right, ["tx_id", "bucket"])
    # Write the bounds as intervals so Spark can derive when to evict streaming join state.
    lower_bound = col("pay_ts") - expr(
        f"INTERVAL {to_interval_string(time_range.before)}"
    )
    upper_bound = col("pay_ts") + expr(
        f"INTERVAL {to_interval_string(time_range.after)}"
    )
    return joined.filter(col("receipt_ts").between(lower_bound, upper_bound)).drop(
        "bucket"
    )


def reconcile(
    payments: DataFrame, receipts: DataFrame, time_range: TimeRange = RECEIPT_TIME_RANGE
) -> DataFrame:
    """Return the :func:`find_matching_pairs` result plus all unmatched rows, with ``status``."""
    pairs = find_matching_pairs(payments, receipts, time_range)
    return with_match_status(
        pairs.unionByName(find_unmatched(payments, receipts, time_range))
    )


def with_match_status(df: DataFrame) -> DataFrame:
    """Prepend a ``status`` column to matched and unmatched rows."""
    return df.select(match_status(has("pay_seq"), has("receipt_seq")), "*")


def find_unmatched(
    payments: DataFrame, receipts: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Return the rows whose nearest counterpart in each direction is missing or out of range."""
    combined = _select_payment_columns(payments).unionByName(
        _select_receipt_columns(receipts), allowMissingColumns=True
    )
    pay_ts = col("pay_ts")
    receipt_ts = col("receipt_ts")
    timestamped = combined.withColumn("ts", coalesce(pay_ts, receipt_ts))
    with_neighbors = Timeline(
        timestamped, ["tx_id"], ["ts", "pay_seq", "receipt_seq"]
    ).scan(
        last_payment=max_before(pay_ts),
        last_receipt=max_before(receipt_ts),
        next_payment=min_after(pay_ts),
        next_receipt=min_after(receipt_ts),
    )
    in_range = greatest(
        lit(False),
        time_range.holds("last_payment", receipt_ts),
        time_range.holds("next_payment", receipt_ts),
        time_range.holds(pay_ts, col("last_receipt")),
        time_range.holds(pay_ts, col("next_receipt")),
    )
    return with_neighbors.filter(~(has_transaction_id() & in_range)).select(
        *combined.columns
    )


def _select_payment_columns(payments: DataFrame) -> DataFrame:
    return payments.selectExpr("tx_id", "seq AS pay_seq", "order_id", "ts AS pay_ts")


def _select_receipt_columns(receipts: DataFrame) -> DataFrame:
    return receipts.selectExpr(
        "tx_id", "seq AS receipt_seq", "pay_channel", "ts AS receipt_ts"
    )
