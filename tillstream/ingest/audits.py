"""Data quality checks on input delivery, to run before relying on downstream results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    unix_micros,
)

from tillstream.functions.time import SECOND, floor_div, to_micros
from tillstream.operators.lateness import with_arrival_watermark
from tillstream.operators.timeline import Timeline
from tillstream.plans.lineage import materialize
from tillstream.sources.topics import POSITION_COLUMNS


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset range and the redelivered and missing record counts per topic partition."""
    offsets = records.groupBy(*POSITION_COLUMNS).agg(count("*").alias("copies"))
    timeline = Timeline(materialize(offsets), ["topic_partition"], ["topic_offset"])
    gap_size = coalesce(col("topic_offset") - col("lag_1.topic_offset") - 1, lit(0))
    return (
        timeline.lag(["topic_offset"])
        .groupBy("topic_partition")
        .agg(
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            count("*").alias("records"),
            F.sum(col("copies") - 1).alias("redelivered"),
            F.sum(gap_size).alias("missing"),
            count_if(gap_size > 0).alias("gaps"),
            F.max(gap_size).alias("longest_gap"),
        )
    )


def profile_out_of_order_rows(
    logs: Mapping[str, DataFrame], thresholds_seconds: Sequence[int] = (1, 3, 61)
) -> DataFrame:
    """Count, per log, the rows that lag behind an earlier arrival by more than each threshold.

    A streaming job with that threshold as its watermark delay would treat these rows as late.
    """
    tagged = [
        log.select(lit(name).alias("log_name"), "seq", "ts")
        for name, log in logs.items()
    ]
    timestamped_df = reduce(DataFrame.union, tagged).filter(isnotnull("ts"))
    lag = greatest(unix_micros("watermark") - unix_micros("ts"), lit(0))
    late_counts = [
        count_if(lag > to_micros(threshold * SECOND)).alias(f"over_{threshold}s")
        for threshold in thresholds_seconds
    ]
    return (
        with_arrival_watermark(timestamped_df, keys=["log_name"])
        .groupBy("log_name")
        .agg(
            count("*").alias("timed_rows"),
            count_if(lag > 0).alias("out_of_order"),
            *late_counts,
            floor_div(F.max(lag), 1000).alias("max_lag_ms"),
        )
    )
