"""Schemas and read/write helpers for the Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# ``seq`` is a row's sequence number: unique within its table and increasing in arrival order.
SCHEMAS = {
    "feed_lines": "seq bigint, feed string, file_name string, line string",
    "access_lines": "seq bigint, line string",
    "behavior_topic": (
        "topic_partition bigint, topic_offset bigint, append_ts timestamp, payload binary"
    ),
    "behavior_events": (
        "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp"
    ),
    "page_requests": (
        "seq bigint, ip string, user_id string, ts timestamp, http_method string, url string"
    ),
    "ad_clicks": (
        "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp"
    ),
    "app_events": "user_id string, behavior string, channel string, ts timestamp",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, ts timestamp",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
    "receipt_events": "seq bigint, tx_id string, pay_channel string, ts timestamp",
    "click_reviews": "user_id bigint, is_fraud boolean",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
