"""Open order counts and payment delay metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    percentile_approx,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tillstream.functions.events import has
from tillstream.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    MICROSECOND,
    to_micros,
    period_end,
    period_number,
    shift_timestamp,
)
from tillstream.orders.status import (
    PAYMENT_TIMEOUT,
    compute_order_milestones,
    order_status,
)

# The rank error of an approximate quantile is at most the value count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def open_orders(
    events: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT, step: timedelta = MINUTE
) -> DataFrame:
    """Count orders awaiting payment at each multiple of ``step``, and those that will time out."""
    closed_ts = least("pay_ts", shift_timestamp("create_ts", timeout))
    open_intervals = compute_order_milestones(events).filter(
        col("create_ts") < closed_ts
    )
    interval_counts = open_intervals.groupBy(
        (period_number(shift_timestamp("create_ts", -MICROSECOND), step) + 1).alias(
            "first"
        ),
        period_number(shift_timestamp(closed_ts, -MICROSECOND), step).alias("last"),
    ).agg(
        count("*").alias("orders"),
        count_if(order_status(timeout) != "paid").alias("unpaid"),
    )
    return (
        interval_counts.filter(col("first") <= col("last"))
        .withColumn("instant", explode(sequence("first", "last")))
        .groupBy(timestamp_micros(col("instant") * to_micros(step)).alias("at_ts"))
        .agg(
            F.sum("orders").alias("open_orders"), F.sum("unpaid").alias("will_time_out")
        )
    )


def estimate_pay_delay_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    window: timedelta = HOUR,
) -> DataFrame:
    """Estimate percentiles of the creation-to-payment delay in seconds, per creation window."""
    delay_seconds = (unix_micros("pay_ts") - unix_micros("create_ts")) / to_micros(
        SECOND
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(delay_seconds, probabilities, QUANTILE_ACCURACY)
    return (
        compute_order_milestones(events)
        .filter(has("create_ts", "pay_ts"))
        .groupBy(period_end("create_ts", window).alias("window_end"))
        .agg(
            count("*").alias("paid_orders"),
            *[
                estimates[index].alias(f"p{percentile}_s")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
