"""Query entry points for the ad click job and reports, run on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tillstream.ads import cap, fraud, jobs, reports
from tillstream.functions.text import equals
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN


def ad_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the click files and count billable clicks per province and one-hour sliding window."""
    source = table_path(folder, "feed_lines")
    output = new_scratch_path(spark, "ad_clicks")
    return jobs.ad_clicks(spark, source, output, run=DRAIN).read("counts")


def ad_clicks_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Count historical billable clicks per province and one-hour sliding window."""
    return reports.count_billable_by_province(_read_clicks(spark, folder))


def capped_ad_clicks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write clicks partitioned by outcome (kept or dropped) and return the billable ones."""
    outcome = when(cap.DEFAULT_CAP.is_billable(), "kept").otherwise("dropped")
    labeled_df = cap.add_click_numbers(_read_clicks(spark, folder)).withColumn(
        "outcome", outcome
    )
    written_df = write_table(
        labeled_df, output or new_scratch_path(spark, "capped_clicks"), ["outcome"]
    )
    return written_df.filter(equals("outcome", "kept")).drop("outcome")


def blacklist_warnings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the blacklist, with one warning per user, ad and day over the cap."""
    warnings = cap.blacklist(_read_clicks(spark, folder))
    return write_table(warnings, output or new_scratch_path(spark, "blacklist"))


def province_day_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count all clicks per province and one-day sliding window, merging runs of equal counts."""
    return reports.count_province_window_runs(_read_clicks(spark, folder))


def ad_fraud_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clicks removed by the daily cap per ad and day."""
    return cap.compute_cap_impact(_read_clicks(spark, folder))


def ad_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each purchase to the buyer's last billable click in the preceding 24 hours."""
    events = read_table(spark, folder, "behavior_events")
    return reports.attribute_purchases(events, _read_clicks(spark, folder))


def click_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each clicking user's fraud probability with a model trained on labeled accounts."""
    return fraud.compute_fraud_scores(
        _read_clicks(spark, folder), read_table(spark, folder, "click_reviews")
    )


def _read_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_clicks")
