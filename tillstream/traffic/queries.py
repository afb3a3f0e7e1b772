"""Entry points that run the traffic jobs and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN
from tillstream.traffic import bitmaps, counts, jobs, seasonality, sketches


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior files and return page views per hour."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "page_views")
    return jobs.page_views(spark, source, output, run=DRAIN).read("page_views")


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior files and return the exact visitor count per hour."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "visitors")
    return jobs.unique_visitors(spark, source, output, run=DRAIN).read("visitors")


def bitmap_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior files and estimate visitors per hour with a fixed-size bitmap."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "bitmap_visitors")
    return jobs.bitmap_visitors(spark, source, output, run=DRAIN).read("visitors")


def approx_hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior events and estimate visitors per hour with HyperLogLog."""
    source = table_path(data_dir, "behavior_events")
    output = new_scratch_path(spark, "estimates")
    return jobs.estimated_visitors(spark, source, output).read("visitors")


def stream_hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior events and return each hour's views, visitors and most-viewed item."""
    source = table_path(data_dir, "behavior_events")
    output = new_scratch_path(spark, "dashboard")
    return jobs.dashboard(spark, source, output).read("dashboard")


def late_view_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly views and visitors lost by assuming events arrive in event-time order."""
    return counts.measure_late_view_loss(_read_events(spark, data_dir))


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact running visitor count within each hour."""
    return counts.count_running_visitors(_read_events(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, visitors, purchases and buyers by hour, by day and overall."""
    return counts.compute_traffic_rollup(_read_events(spark, data_dir))


def rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, first-time and trailing seven-day visitor counts."""
    return counts.count_rolling_visitors(_read_events(spark, data_dir))


def bitmap_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the visitor undercount caused by hash collisions at several bitmap sizes."""
    return bitmaps.audit_bitmap_sizes(_read_events(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's daily and weekly visitors from stored daily sketches."""
    daily_sketches = sketches.build_daily_sketches(_read_events(spark, data_dir))
    return sketches.estimate_rolling_reach(
        write_table(daily_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return sketches.estimate_audience_overlap(_read_events(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's hourly views with the same hour of the previous seven days."""
    return seasonality.detect_spikes(_read_events(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's hourly views per category from the preceding days."""
    return seasonality.forecast_hourly_views(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")
