"""Approximate visitor counts using mergeable HyperLogLog and theta sketches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
)

from tillstream.functions.events import has, is_item_view
from tillstream.functions.time import HOUR, period_end, utc_date
from tillstream.operators.timeline import Timeline, count_before, sum_overall
from tillstream.plans.lineage import materialize
from tillstream.plans.skew import get_shuffle_partitions
from tillstream.traffic.counts import filter_valid_views

# Standard error is 0.8% for HLL (2**14 registers) and 1.1% for theta (2**13 retained hashes).
HLL_PRECISION = 14
THETA_PRECISION = 13


def estimate_visitors(events: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Return ``(window_end, pv, uv_estimate)`` for a table or stream, with one sketch per window."""
    return (
        filter_valid_views(events)
        .groupBy(period_end("ts", window).alias("window_end"))
        .agg(
            count("*").alias("pv"),
            hll_sketch_estimate(_user_sketch()).alias("uv_estimate"),
        )
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitors per category and UTC day, at most 17 KB each."""
    views = filter_valid_views(events).filter(has("category_id"))
    per_day = views.groupBy("category_id", utc_date("ts").alias("view_day"))
    return per_day.agg(_user_sketch().alias("sketch"))


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each category's daily and trailing-``days`` visitors.

    Requires only the output of :func:`build_daily_sketches`, not the raw events.
    """
    category_window = Window.partitionBy("category_id").orderBy(unix_date("view_day"))
    rolling_sketch = hll_union_agg("sketch").over(
        category_window.rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "category_id",
        "view_day",
        hll_sketch_estimate("sketch").alias("daily_estimate"),
        hll_sketch_estimate(rolling_sketch).alias("weekly_estimate"),
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the audiences of each pair of categories.

    Events are first aggregated into one theta sketch per category, so the self-join involves only
    sketches and produces each pair once.
    """
    category_sketches = materialize(
        events.filter(is_item_view() & has("user_id", "category_id"))
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", THETA_PRECISION).alias("sketch"))
    )
    indexed = Timeline(category_sketches, [], ["category_id"]).scan(
        index=count_before(), categories=sum_overall(lit(1))
    )
    # There are few rows, but each is expensive to process, so repartition them across all tasks.
    indexed = materialize(
        indexed.repartition(get_shuffle_partitions(events.sparkSession), "index")
    )
    replicated = indexed.withColumn(
        "host", explode(sequence(lit(0), col("categories") - 1))
    )
    # To avoid skew, the parity of a pair's index sum decides which index is its join key.
    index, join_key = col("index"), col("host")
    replicated = replicated.filter(
        (index != join_key) & ((index < join_key) == ((index + join_key) % 2 == 0))
    )
    pairs = indexed.selectExpr(
        "index AS host", "category_id AS one", "sketch AS a"
    ).join(replicated.selectExpr("host", "category_id AS other", "sketch AS b"), "host")
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        least("one", "other").alias("category_a"),
        greatest("one", "other").alias("category_b"),
        union_size.alias("union_estimate"),
        least(intersection_size, union_size).alias("shared_estimate"),
    )


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", HLL_PRECISION)
