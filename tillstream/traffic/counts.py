"""Exact counts of page views and visitors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from tillstream.functions.events import has, is_purchase, is_item_view
from tillstream.functions.time import DAY, HOUR, period_end, period_start, utc_date
from tillstream.operators.lateness import with_arrival_watermark
from tillstream.operators.timeline import Timeline, count_before
from tillstream.plans.lineage import materialize


def filter_valid_views(events: DataFrame) -> DataFrame:
    """Return item views with a non-null user ID and timestamp."""
    return events.filter(is_item_view() & has("user_id", "ts"))


def count_running_visitors(events: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Return each visitor's first view per window, with the running visitor count ``uv``."""
    first_views = materialize(
        filter_valid_views(events)
        .groupBy(period_end("ts", window).alias("window_end"), "user_id")
        .agg(F.min(struct("ts", "seq")).alias("first"))
        .select("window_end", "user_id", "first.*")
    )
    running_counts = Timeline(first_views, ["window_end"]).scan(earlier=count_before())
    return running_counts.select(
        "window_end", "user_id", "ts", (col("earlier") + 1).alias("uv")
    )


def count_rolling_visitors(events: DataFrame, days: int = 7) -> DataFrame:
    """Count daily, first-time and trailing-``days`` visitors for each UTC day with a view."""
    visits = (
        filter_valid_views(events)
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    # Count each user once per day: a visit expires after ``days`` or at the user's next visit.
    last_day = least(
        date_add("day", days - 1), date_sub(lead("day").over(user_window), 1)
    )
    exploded_visits = visits.select(
        "day",
        lag("day").over(user_window).isNull().alias("is_new"),
        date_diff(last_day, "day").alias("last_age"),
    ).withColumn("age", explode(sequence(lit(0), "last_age")))
    is_visit_day = col("age") == 0
    return (
        exploded_visits.groupBy(date_add("day", "age").alias("view_day"))
        .agg(
            count_if(is_visit_day).alias("daily_uv"),
            count_if(is_visit_day & col("is_new")).alias("new_uv"),
            count("*").alias("weekly_uv"),
        )
        .filter(col("daily_uv") > 0)
    )


def compute_traffic_rollup(events: DataFrame) -> DataFrame:
    """Count views, visitors, purchases and buyers at the ``hour``, ``day`` and ``all`` grains."""
    sum_exprs = [F.sum("pv").alias("pv"), F.sum("buys").alias("buys")]
    per_user_and_hour = (
        events.filter((is_item_view() | is_purchase()) & has("ts"))
        .groupBy("user_id", period_start("ts", HOUR).alias("period_start"))
        .agg(
            count_if(is_item_view()).alias("pv"), count_if(is_purchase()).alias("buys")
        )
    )
    day_start = period_start("period_start", DAY).alias("period_start")
    per_user_and_day = per_user_and_hour.groupBy("user_id", day_start).agg(*sum_exprs)
    all_time_period = lit(None).cast("timestamp").alias("period_start")
    per_user = per_user_and_day.groupBy("user_id", all_time_period).agg(*sum_exprs)

    def aggregate_totals(grain: str, user_counts: DataFrame) -> DataFrame:
        return user_counts.groupBy(lit(grain).alias("grain"), "period_start").agg(
            F.sum("pv").alias("pv"),
            count_if(has("user_id") & (col("pv") > 0)).alias("uv"),
            F.sum("buys").alias("buys"),
            count_if(has("user_id") & (col("buys") > 0)).alias("buyers"),
        )

    hourly = aggregate_totals("hour", per_user_and_hour)
    daily = aggregate_totals("day", per_user_and_day)
    return hourly.union(daily).union(aggregate_totals("all", per_user))


def measure_late_view_loss(events: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Count views and visitors per window, both with and without late views.

    A view is late if it arrives after any event with a timestamp at or past the end of its window.
    """
    views = with_arrival_watermark(events.filter(has("ts"))).filter(is_item_view())
    window_end = period_end("ts", window)
    is_on_time = coalesce(col("watermark") < window_end, lit(True))
    per_user = views.groupBy(window_end.alias("window_end"), "user_id").agg(
        count("*").alias("views"), count_if(is_on_time).alias("timely_views")
    )
    return per_user.groupBy("window_end").agg(
        F.sum("views").alias("pv"),
        F.sum("timely_views").alias("pv_on_time"),
        count("user_id").alias("uv"),
        count_if(has("user_id") & (col("timely_views") > 0)).alias("uv_on_time"),
    )
