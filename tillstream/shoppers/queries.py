"""Entry points that run the shopper jobs, reports and models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.lineage import new_scratch_path
from tillstream.shoppers import (
    jobs,
    journeys,
    propensity,
    recommendations,
    risk,
    segments,
)
from tillstream.shoppers.holdout import split_last_days
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN


def stream_dedup_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming deduplication job and return the distinct behavior events."""
    source = table_path(data_dir, "behavior_events")
    output = new_scratch_path(spark, "clean_events")
    return jobs.deduplicate(spark, source, output).read("events").drop("event_day")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sessionization job and return each user's sessions."""
    source = table_path(data_dir, "behavior_events")
    output = new_scratch_path(spark, "sessions")
    return jobs.user_sessions(spark, source, output).read("sessions").drop("period")


def stream_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job that classifies cart additions as bought within a day or abandoned."""
    source = table_path(data_dir, "behavior_events")
    output = new_scratch_path(spark, "carts")
    tables = jobs.cart_abandonment(spark, source, output, run=DRAIN)
    return tables.read("bought").union(tables.read("abandoned")).drop("day")


def risky_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three feeds and return the purchases made within a day of a click or login warning."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "risky_purchases")
    return risk.risky_purchases(spark, source, output, run=DRAIN).read("review_queue")


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users at each step of the ordered view, cart, purchase funnel for each item."""
    return journeys.compute_purchase_funnel(_read_behavior_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention, grouping users into cohorts by the date of their first visit."""
    return journeys.compute_retention_cohorts(_read_behavior_events(spark, data_dir))


def item_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten unseen items per user, holding out the last three days, and save the result."""
    recommended = recommendations.recommend_items(
        split_last_days(_read_behavior_events(spark, data_dir)).history
    )
    return write_table(
        recommended, output or new_scratch_path(spark, "recommendations")
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of buying in the last three days, using only earlier data."""
    return propensity.backtest(_read_behavior_events(spark, data_dir))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their view, favorite, cart and purchase counts."""
    return segments.segment_shoppers(_read_behavior_events(spark, data_dir))


def _read_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")
