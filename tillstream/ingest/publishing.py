"""Jobs that publish behavior lines to a topic.

If ``brokers`` is set, records are written to Kafka, whose Spark sink is at-least-once. Otherwise,
they are written exactly once to the ``records`` table, which consumers can read instead of a topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillstream.sources.feeds import format_feed_lines
from tillstream.sources.topics import build_client_options, encode_records, to_kafka
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import read_line_stream, read_table_stream
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches

DEFAULT_TOPIC = "hotitems"
FOLDER_TOPIC_PARTITIONS = 16


@resumable("topic")
def publish_lines(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    kafka_properties: Mapping[str, str] | None = None,
    run: Run = CATCH_UP,
) -> Output:
    """Publish every line of the behavior files to a topic, unchanged and without a key."""

    def process_batch(batch: MicroBatch) -> None:
        _publish_batch(batch, batch.rows, topic, brokers, kafka_properties)

    return run_batches(
        read_line_stream(spark, source, "behavior", run), process_batch, output, run
    )


@resumable("topic")
def publish_events(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    kafka_properties: Mapping[str, str] | None = None,
    run: Run = CATCH_UP,
) -> Output:
    """Replay a typed behavior table into a topic, in the line format that consumers parse.

    Rows that cannot be serialized as a valid line are written to ``unpublishable`` with the reason.
    """

    def process_batch(batch: MicroBatch) -> None:
        formatted_df = format_feed_lines(batch.rows, "behavior")
        is_valid = isnull("reason")
        batch.append("unpublishable", formatted_df.filter(~is_valid).drop("line"))
        _publish_batch(
            batch, formatted_df.filter(is_valid), topic, brokers, kafka_properties
        )

    return run_batches(
        read_table_stream(spark, source, "behavior_events"), process_batch, output, run
    )


def _publish_batch(
    batch: MicroBatch,
    lines: DataFrame,
    topic: str,
    brokers: str | None,
    properties: Mapping[str, str] | None,
) -> None:
    records = encode_records(lines, topic, FOLDER_TOPIC_PARTITIONS)
    if brokers is None:
        batch.append("records", records)
    else:
        to_kafka(records).write.format("kafka").save(
            **build_client_options(brokers, properties)
        )
