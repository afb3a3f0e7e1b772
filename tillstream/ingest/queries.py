"""Query entry points for the ingestion jobs and audits, run on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.ingest import audits, consuming, late_rows, loading, publishing
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path

SEQUENCED_LOGS = (
    "behavior_events",
    "page_requests",
    "ad_clicks",
    "login_events",
    "order_events",
    "receipt_events",
)


def ingest_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five feeds into typed tables and return their union."""
    source = table_path(folder, "feed_lines")
    output = new_scratch_path(spark, "feeds")
    return loading.all_feeds(loading.load_feeds(spark, source, output))


def feed_line_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return every malformed feed line with its rejection reason."""
    lines = read_table(spark, folder, "feed_lines")
    return loading.write_rejects(lines, output or new_scratch_path(spark, "rejects"))


def strict_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds, rejecting any file with a malformed line, and return the load log."""
    source = table_path(folder, "feed_lines")
    output = new_scratch_path(spark, "strict")
    return loading.load_feeds_strictly(spark, source, output).read("load_log")


def live_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows each feed job treats as late on live input, and whether it drops them."""
    source = table_path(folder, "feed_lines")
    output = new_scratch_path(spark, "live_jobs")
    return late_rows.replay_live(spark, source, output)


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the web server access log into a typed request table."""
    source = table_path(folder, "access_lines")
    output = new_scratch_path(spark, "requests")
    return loading.load_access_log(spark, source, output).read("requests")


def ingest_behavior_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Load the behavior topic into a deduplicated, typed table."""
    source = table_path(folder, "behavior_topic")
    output = new_scratch_path(spark, "topic")
    return (
        consuming.load_behavior_topic(spark, source, output)
        .read("events")
        .drop("append_day")
    )


def publish_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lines of the behavior files and return the resulting topic records."""
    source = table_path(folder, "feed_lines")
    output = new_scratch_path(spark, "published")
    records = publishing.publish_lines(spark, source, output).read("records")
    return records.select("seq", "topic", "record_key", "payload")


def publish_behavior_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the typed behavior table and return the published lines."""
    source = table_path(folder, "behavior_events")
    output = new_scratch_path(spark, "replayed")
    records = publishing.publish_events(spark, source, output).read("records")
    return records.select("seq", col("payload").cast("string").alias("line"))


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and redelivered records per partition of the behavior topic."""
    return audits.audit_offsets(read_table(spark, folder, "behavior_topic"))


def log_disorder_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the out-of-order arrivals in each typed log."""
    logs = {name: read_table(spark, folder, name) for name in SEQUENCED_LOGS}
    return audits.profile_out_of_order_rows(logs)
