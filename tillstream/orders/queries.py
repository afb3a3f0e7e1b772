"""Entry points that run the order jobs and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.orders import jobs, status, waiting
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.tables import read_table, table_path, write_table
from tillstream.streaming.runner import DRAIN


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files and return each creation event as paid or timed out."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "order_timeouts")
    tables = jobs.order_timeouts(spark, source, output, run=DRAIN)
    return tables.read("paid").union(tables.read("timed_out"))


def order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files and return orders classified into the four payment statuses."""
    source = table_path(data_dir, "feed_lines")
    output = new_scratch_path(spark, "order_status")
    tables = jobs.order_status(spark, source, output, run=DRAIN)
    return tables.read("paid").union(tables.read("irregular"))


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events and return each order's current state."""
    source = table_path(data_dir, "order_events")
    output = new_scratch_path(spark, "order_state")
    return jobs.order_state(spark, source, output).read("orders")


def order_timeout_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored creation event as paid within 15 minutes or timed out."""
    return status.compute_creation_outcomes(_read_order_events(spark, data_dir))


def order_status_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the final status of every stored order and write it partitioned by status."""
    statuses = status.order_statuses(_read_order_events(spark, data_dir))
    return write_table(
        statuses, output or new_scratch_path(spark, "order_statuses"), ["status"]
    )


def open_orders_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return waiting.open_orders(_read_order_events(spark, data_dir))


def approx_pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment delay percentiles by hour of order creation."""
    return waiting.estimate_pay_delay_quantiles(_read_order_events(spark, data_dir))


def _read_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")
