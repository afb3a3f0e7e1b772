"""Order status classification based on the time from creation to payment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    struct,
    unix_millis,
    when,
)

from tillstream.functions.events import has, is_order_created, is_order_paid
from tillstream.functions.time import MINUTE, shift_timestamp
from tillstream.operators.patterns import match_followed_by, assign_pairing_cases

PAYMENT_TIMEOUT = 15 * MINUTE

# Exact output message for each outcome.
CREATION_PAID_MESSAGE = "payed_successfully"
CREATION_TIMEOUT_MESSAGE = "timeout:+%d"
STATUS_MESSAGES = {
    "paid": "payed successfully",
    "paid_late": "payed but already timeout",
    "timeout": "order timeout",
    "pay_without_create": "payed but not found create log",
}


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep order events with a non-null ``order_id`` and ``ts``."""
    return events.filter(has("order_id", "ts"))


def compute_creation_outcomes(
    events: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Label each creation ``paid`` if a payment follows within ``timeout``, else ``timeout``."""
    creations = match_followed_by(
        filter_valid_events(events),
        ["order_id"],
        is_order_created(),
        is_order_paid(),
        timeout,
    )
    is_paid = has("then_ts")
    timeout_message = format_string(CREATION_TIMEOUT_MESSAGE, unix_millis("deadline"))
    return creations.select(
        "order_id",
        col("seq").alias("create_seq"),
        when(is_paid, "paid").otherwise("timeout").alias("status"),
        col("ts").alias("create_ts"),
        col("then_ts").alias("pay_ts"),
        "deadline",
        when(is_paid, CREATION_PAID_MESSAGE).otherwise(timeout_message).alias("msg"),
    )


def compute_order_milestones(events: DataFrame) -> DataFrame:
    """Return each order's earliest ``create_ts`` and ``pay_ts``, one of which may be null."""
    return (
        filter_valid_events(events)
        .filter(is_order_created() | is_order_paid())
        .groupBy("order_id")
        .agg(
            F.min(when(is_order_created(), col("ts"))).alias("create_ts"),
            F.min(when(is_order_paid(), col("ts"))).alias("pay_ts"),
        )
    )


def order_status(timeout: timedelta) -> Column:
    """Derive the status, a key of ``STATUS_MESSAGES``, from ``create_ts`` and ``pay_ts``."""
    return (
        when(~has("pay_ts"), "timeout")
        .when(~has("create_ts"), "pay_without_create")
        .when(col("pay_ts") < shift_timestamp("create_ts", timeout), "paid")
        .otherwise("paid_late")
    )


def order_statuses(
    events: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each order as paid, paid late, timed out, or paid without a creation event."""
    return _with_status(compute_order_milestones(events), ["order_id"], timeout)


def assign_order_cases(
    events: DataFrame, timeout: timedelta, grace: timedelta
) -> DataFrame:
    """Group each order's creation and payment events into independent, consecutive cases.

    A creation event waits for a payment until ``grace`` after its deadline, and a payment waits
    ``grace`` for a creation event. Once a case closes, the order's next event opens a new one.
    """
    expiry_ts = when(
        is_order_created(), shift_timestamp("ts", timeout + grace)
    ).otherwise(shift_timestamp("ts", grace))
    return assign_pairing_cases(events, ["order_id"], is_order_created(), expiry_ts)


def compute_case_statuses(case_events: DataFrame, timeout: timedelta) -> DataFrame:
    """Compute the status of each case from :func:`assign_order_cases`.

    A case is identified by ``first_seq``, the sequence number of its opening event.
    """

    def get_event_ts(is_event_type: Column) -> Column:
        return when(is_event_type, col("ts")).when(col("met"), col("closed_ts"))

    timestamp_cols = {
        "create_ts": get_event_ts(is_order_created()),
        "pay_ts": get_event_ts(is_order_paid()),
    }
    cases = (
        case_events.filter("opens")
        .withColumns(timestamp_cols)
        .withColumnRenamed("seq", "first_seq")
    )
    return _with_status(cases, ["order_id", "first_seq"], timeout)


def _with_status(df: DataFrame, keys: Sequence[str], timeout: timedelta) -> DataFrame:
    status = col("status")
    message = coalesce(
        *[when(status == name, text) for name, text in STATUS_MESSAGES.items()]
    )
    return df.withColumn("status", order_status(timeout)).select(
        *keys,
        "status",
        "create_ts",
        "pay_ts",
        shift_timestamp("create_ts", timeout).alias("deadline"),
        message.alias("msg"),
    )


def get_latest_order_states(events: DataFrame) -> DataFrame:
    """Return each order's latest event and transaction.

    Supports batch and streaming DataFrames, with events in any arrival order.
    """
    last_event = F.max(struct("ts", "seq", "event_type"))
    last_transaction = F.max(when(col("tx_id") != "", struct("ts", "seq", "tx_id")))
    return (
        filter_valid_events(events)
        .groupBy("order_id")
        .agg(
            last_event["event_type"].alias("last_event_type"),
            F.min("ts").alias("first_ts"),
            last_event["ts"].alias("last_ts"),
            last_transaction["tx_id"].alias("tx_id"),
            count("*").alias("event_count"),
        )
    )
