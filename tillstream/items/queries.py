"""Entry points that run the item jobs and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.ads.cap import get_blacklisted_users
from tillstream.items import baskets, deliveries, heavy_hitters, jobs, rankings
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior topic and return the five most viewed items per sliding hour."""
    source = table_path(data_dir, "behavior_topic")
    output = new_scratch_path(spark, "hot_items")
    return jobs.hot_items(spark, source, output, run=DRAIN).read("ranking")


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL job and replay its changelog to get the final ranking."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "hot_items_sql")
    tables = jobs.hot_items_sql(spark, source, output, run=DRAIN)
    return jobs.replay_changelog(tables.read("changelog"))


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per sliding hour from historical events."""
    return rankings.rank_top_items(_read_events(spark, data_dir))


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and sliding hour."""
    return rankings.count_item_views(_read_events(spark, data_dir))


def hot_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a formatted leaderboard for each window to a directory."""
    reports = rankings.format_item_leaderboards(
        rankings.rank_top_items(_read_events(spark, data_dir))
    )
    return write_table(reports, output or new_scratch_path(spark, "reports"))


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking rows added and retracted by each behavior file."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "changelog")
    return deliveries.update_ranking_changelog(spark, source, output).read("changelog")


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five most viewed items per sliding hour, with their view share."""
    return rankings.rank_top_items_by_category(_read_events(spark, data_dir))


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour increase in views."""
    return rankings.rank_trending_items(_read_events(spark, data_dir))


def hot_items_without_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items, excluding views from users who ever exceeded the daily click cap."""
    blacklist = get_blacklisted_users(read_table(spark, data_dir, "ad_clicks"))
    return rankings.rank_top_items_excluding_users(
        _read_events(spark, data_dir), blacklist
    )


def incremental_item_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, unique visitors and purchases per item in two incremental batches."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "item_days")
    return deliveries.update_item_days(spark, source, output, batches=2).read(
        "item_days"
    )


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least half a percent of a day's views, using bounded memory."""
    return heavy_hitters.find_heavy_hitters(_read_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs co-purchased by at least two users, with their lift."""
    return baskets.find_co_purchased_pairs(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")
