"""Entry points that run the marketing job and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.marketing import attribution, funnel, jobs
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path
from tillstream.streaming.runner import DRAIN


def app_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream app events and count them per channel and behavior over a one-day sliding window."""
    source_path = table_path(data_dir, "app_events")
    output_path = new_scratch_path(spark, "app_channels")
    return jobs.app_channels(spark, source_path, output_path, run=DRAIN).read("counts")


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that downloaded, installed and uninstalled, by first-touch channel."""
    return funnel.compute_channel_funnel(read_table(spark, data_dir, "app_events"))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each channel, the share of installs that would remain if it were removed."""
    return attribution.compute_removal_effects(
        read_table(spark, data_dir, "app_events")
    )
