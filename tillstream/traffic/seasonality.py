"""Spike detection and forecasting for hourly views per category, based on daily seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    lit,
    percentile,
    pmod,
    sequence,
    sort_array,
    timestamp_micros,
    when,
)

from tillstream.functions.events import has, is_item_view
from tillstream.functions.time import HOUR, floor_div, to_micros, period_number
from tillstream.plans.lineage import materialize_with_metrics

HOURS_PER_DAY = 24


def detect_spikes(events: DataFrame, days: int = 7, factor: float = 3.0) -> DataFrame:
    """Flag the hours in which a category has at least ``factor`` times its baseline views.

    The baseline ``usual_pv`` is the median for the same hour over the previous ``days``, excluding
    days with no views in that hour.
    """
    baseline_window = (
        Window.partitionBy("category_id", "hour").orderBy("day").rangeBetween(-days, -1)
    )
    with_baseline = _count_hourly_views(events).withColumn(
        "usual_pv", percentile("pv", 0.5).over(baseline_window)
    )
    is_spike = coalesce(col("pv") >= col("usual_pv") * factor, lit(False))
    return with_baseline.select(
        "category_id", _window_end(), "pv", "usual_pv", is_spike.alias("is_spike")
    )


def forecast_hourly_views(events: DataFrame, days: int = 7) -> DataFrame:
    """Forecast each category's hourly views for the latest day from the preceding ``days``.

    The forecast is the category's share of recent views times the site-wide mean views for that
    hour. Pooling the hourly profile across categories avoids overfitting small ones, and
    winsorizing each hour's peak day keeps a one-off sale from inflating the forecast. The result
    also includes ``actual_pv``.
    """
    hourly, metrics = materialize_with_metrics(
        _count_hourly_views(events), target=F.max("day")
    )
    target_day = lit(metrics["target"]).cast("bigint")
    history = hourly.filter(col("day") < target_day)
    recent = history.filter(col("day") >= target_day - days)
    observed_days, total_recent_views = recent.agg(
        count_distinct("day"), F.sum("pv")
    ).first()

    hourly_totals = recent.groupBy("hour", "day").agg(F.sum("pv").alias("pv"))
    hourly_profile = hourly_totals.groupBy("hour").agg(
        _winsorized_mean_views(observed_days).alias("shop_pv")
    )
    recent_pv = F.sum(when(col("day") >= target_day - days, col("pv")))
    shares = history.groupBy("category_id").agg(
        (recent_pv / (total_recent_views or 1)).alias("share")
    )
    hours = explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    return (
        shares.select("*", target_day.alias("day"), hours.alias("hour"))
        .join(hourly_profile, "hour", "left")
        .join(hourly, ["category_id", "day", "hour"], "left")
        .select(
            "category_id",
            _window_end(),
            coalesce("pv", lit(0)).alias("actual_pv"),
            coalesce(col("share") * col("shop_pv"), lit(0.0)).alias("forecast_pv"),
        )
    )


def _winsorized_mean_views(observed_days: int) -> Column:
    """Return the mean ``pv`` per day, with the highest value capped at the second highest.

    Falls back to the plain mean with fewer than three observed days.
    """
    if observed_days < 3:
        return F.sum("pv") / max(observed_days, 1)
    views_desc = sort_array(collect_list("pv"), asc=False)
    second_highest = coalesce(get(views_desc, 1), lit(0))
    return (F.sum("pv") - F.max("pv") + second_highest) / observed_days


def _count_hourly_views(events: DataFrame) -> DataFrame:
    """Count views by category, ``day`` (days since the epoch) and ``hour`` (hour of day)."""
    epoch_hour = period_number("ts", HOUR)
    return (
        events.filter(is_item_view() & has("category_id", "ts"))
        .groupBy(
            "category_id",
            floor_div(epoch_hour, HOURS_PER_DAY).alias("day"),
            pmod(epoch_hour, lit(HOURS_PER_DAY)).alias("hour"),
        )
        .agg(count("*").alias("pv"))
    )


def _window_end() -> Column:
    end_epoch_hour = col("day") * HOURS_PER_DAY + col("hour") + 1
    return timestamp_micros(end_epoch_hour * to_micros(HOUR)).alias("window_end")
