"""Batch reconciliation reports on stored payments and receipts.

The reports only need to know whether a row has a match, so they never compute all matching pairs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tillstream.functions.events import has, is_order_created, is_order_paid
from tillstream.functions.time import HOUR, period_end
from tillstream.operators.joins import TimeRange, as_of_join
from tillstream.orders.status import PAYMENT_TIMEOUT, filter_valid_events, order_status
from tillstream.payments.matching import (
    RECEIPT_TIME_RANGE,
    has_transaction_id,
    match_status,
)
from tillstream.plans.lineage import materialize


def unmatched_payments(
    payments: DataFrame, receipts: DataFrame, time_range: TimeRange = RECEIPT_TIME_RANGE
) -> DataFrame:
    """Return payments with no matching receipt, with ``reason`` no_id, off_time or no_receipt."""
    df = payments.select("seq", "order_id", "tx_id", "ts")
    return _with_unmatched_reason(df, receipts, time_range, "no_receipt").filter(
        has("reason")
    )


def unmatched_receipts(
    payments: DataFrame, receipts: DataFrame, time_range: TimeRange = RECEIPT_TIME_RANGE
) -> DataFrame:
    """Return receipts with no matching payment, with ``reason`` no_id, off_time or no_payment."""
    df = receipts.select("seq", "tx_id", "pay_channel", "ts")
    return _with_unmatched_reason(
        df, payments, time_range.mirrored(), "no_payment"
    ).filter(has("reason"))


def compute_channel_settlement(
    payments: DataFrame,
    receipts: DataFrame,
    time_range: TimeRange = RECEIPT_TIME_RANGE,
    window: timedelta = HOUR,
) -> DataFrame:
    """Count matched, out-of-range and orphaned receipts per payment channel and window."""
    classified = _with_unmatched_reason(
        receipts.filter(has("ts")), payments, time_range.mirrored(), "no_payment"
    )
    matched_count = count_if(~has("reason"))
    return classified.groupBy(
        "pay_channel", period_end("ts", window).alias("window_end")
    ).agg(
        count("*").alias("receipts"),
        matched_count.alias("in_time"),
        count_if(col("reason") == "off_time").alias("off_time"),
        count_if(col("reason") != "off_time").alias("orphaned"),
        (matched_count / count("*")).alias("match_rate"),
    )


def match_by_transaction(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Summarize each transaction's payments and receipts, matching on ID with no time limit."""
    combined = payments.select("tx_id", "ts", lit(True).alias("paid")).union(
        receipts.select("tx_id", "ts", lit(False))
    )
    is_payment = col("paid")
    totals = (
        combined.filter(has_transaction_id())
        .groupBy("tx_id")
        .agg(
            count_if(is_payment).alias("payments"),
            count_if(~is_payment).alias("receipts"),
            F.min(when(is_payment, col("ts"))).alias("pay_ts"),
            F.min(when(~is_payment, col("ts"))).alias("receipt_ts"),
        )
    )
    status = match_status(col("payments") > 0, col("receipts") > 0)
    return totals.select(
        "tx_id", status, "payments", "receipts", "pay_ts", "receipt_ts"
    )


def build_order_ledger(
    order_events: DataFrame,
    receipts: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    time_range: TimeRange = RECEIPT_TIME_RANGE,
) -> DataFrame:
    """Return each order's status, transaction count and first receipt for its first payment."""
    payment_tx_id = when(is_order_paid() & has_transaction_id(), col("tx_id")).alias(
        "paid_with"
    )
    per_transaction = (
        filter_valid_events(order_events)
        .filter(is_order_created() | is_order_paid())
        .groupBy("order_id", payment_tx_id)
        .agg(
            F.min(when(is_order_created(), col("ts"))).alias("create_ts"),
            F.min(when(is_order_paid(), struct("ts", "seq", "tx_id"))).alias("payment"),
        )
    )
    orders = per_transaction.groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"),
        F.min("payment")["ts"].alias("ts"),
        F.min("payment")["tx_id"].alias("tx_id"),
        count("paid_with").alias("tx_count"),
    )
    receipts_with_id = receipts.filter(has_transaction_id())
    matched = as_of_join(
        materialize(orders), receipts_with_id, ["tx_id"], time_range, take="first"
    )
    return matched.withColumnRenamed("ts", "pay_ts").select(
        "order_id",
        order_status(timeout).alias("status"),
        "tx_id",
        col("match.ts").alias("receipt_ts"),
        "match.pay_channel",
        "tx_count",
    )


def _with_unmatched_reason(
    df: DataFrame, other_df: DataFrame, time_range: TimeRange, missing_key_reason: str
) -> DataFrame:
    """Add a ``reason`` column saying why a row has no match in ``other_df``; null if it has one."""
    candidates = other_df.filter(has_transaction_id()).select("tx_id", "ts", "seq")
    reason = (
        when(~has_transaction_id(), "no_id")
        .when(~col("key_known"), missing_key_reason)
        .when(~has("match"), "off_time")
    )
    matched = as_of_join(df, candidates, ["tx_id"], time_range, take="last")
    return matched.select(*df.columns, reason.alias("reason"))
