"""Message topics backed by a Kafka broker or emulated by a directory of records.

Using a broker requires the ``spark-sql-kafka`` package on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    pmod,
    try_validate_utf8,
    when,
    xxhash64,
)

from tillstream.sources.feeds import parse_feed_lines

KAFKA_SCHEME = "kafka://"
POSITION_COLUMNS = ("topic_partition", "topic_offset")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, addressed as ``kafka://host:9092,other:9092/name``."""

    servers: str
    name: str

    @classmethod
    def at(cls, address: str) -> KafkaTopic | None:
        """Parse ``address`` as a Kafka topic, or return ``None`` if it is a directory path."""
        if not str(address).startswith(KAFKA_SCHEME):
            return None
        servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"expected {KAFKA_SCHEME}servers/topic, got {address!r}")
        return cls(servers, name)

    def consumer_options(
        self,
        from_latest: bool,
        group_id: str | None,
        properties: Mapping[str, str] | None = None,
    ) -> dict[str, str]:
        """Build the options for Spark's Kafka source. Checkpointed offsets take precedence."""
        options = {
            **build_client_options(self.servers, properties),
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
        }
        return options if group_id is None else {**options, "kafka.group.id": group_id}


def build_client_options(
    servers: str, properties: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Convert Kafka client properties, such as ``security.protocol``, to Spark options."""
    client_config = {**(properties or {}), "bootstrap.servers": servers}
    return {f"kafka.{name}": value for name, value in client_config.items()}


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the schema of a directory-backed topic."""
    return messages.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("append_ts"),
        col("value").alias("payload"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert :func:`encode_records` output to the schema that Spark's Kafka sink expects."""
    return records.select(
        "topic", col("record_key").alias("key"), col("payload").alias("value")
    )


def encode_records(lines: DataFrame, topic: str, num_partitions: int) -> DataFrame:
    """Encode each ``(seq, line)`` row as a record with a null key and a UTF-8 payload.

    Records also get a partition, offset and append timestamp, so that a directory of them can be
    consumed like a topic. A Kafka broker assigns its own values.
    """
    return lines.select(
        "seq",
        lit(topic).alias("topic"),
        lit(None).cast("binary").alias("record_key"),
        col("line").cast("binary").alias("payload"),
        pmod(xxhash64("seq"), lit(num_partitions)).alias("topic_partition"),
        col("seq").alias("topic_offset"),
        current_timestamp().alias("append_ts"),
    )


def parse_records(records: DataFrame, feed: str) -> DataFrame:
    """Parse each ``payload`` as a feed line, adding typed columns and a rejection ``reason``.

    Payloads that are null or not valid UTF-8 get the reason ``bad_payload``.
    """
    line = try_validate_utf8(col("payload").cast("string"))
    parsed = parse_feed_lines(
        records.withColumns({"feed": lit(feed), "line": line}), feed
    )
    reason = when(isnull("line"), "bad_payload").otherwise(col("reason"))
    return parsed.withColumn("reason", reason).drop("feed", "line")
