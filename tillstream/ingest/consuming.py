"""Exactly-once ingestion of the behavior topic."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from tillstream.functions.time import utc_date
from tillstream.sources.feeds import FEED_FIELDS
from tillstream.sources.tables import SCHEMAS
from tillstream.sources.topics import (
    POSITION_COLUMNS,
    KafkaTopic,
    from_kafka,
    parse_records,
)
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import apply_malformed_policy, read_table_stream
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches


@dataclass(frozen=True)
class BehaviorConsumer:
    """Reads behavior lines from a ``kafka://servers/topic`` address or a folder of records.

    Attributes:
        from_latest: On a job's first start, skip the records that the topic already holds.
        group: The consumer group to join on a broker.
        properties: Further properties of the Kafka client, such as its security settings.
    """

    address: str
    from_latest: bool = False
    group: str | None = None
    properties: Mapping[str, str] | None = None

    def stream(self, spark: SparkSession, output: str, run: Run) -> DataFrame:
        """Return a stream of parsed records. Only malformed records keep their ``payload``."""
        topic = KafkaTopic.at(self.address)
        if topic is None:
            records = self._folder_stream(spark, output, run)
        else:
            options = topic.consumer_options(
                self.from_latest, self.group, self.properties
            )
            records = from_kafka(
                spark.readStream.format("kafka").options(**options).load()
            )
        return apply_malformed_policy(
            parse_records(records, "behavior"), "payload", run
        )

    def land(self, batch: MicroBatch) -> DataFrame:
        """Append a batch's records to ``events`` or ``quarantine``, and return the new events."""
        metadata_cols = [*POSITION_COLUMNS, utc_date("append_ts").alias("append_day")]
        parsed_df = batch.cache(batch.rows)
        is_valid = isnull("reason")
        rejected_df = parsed_df.filter(~is_valid).select(
            *metadata_cols, "payload", "reason"
        )
        self._append(batch, "quarantine", rejected_df)
        events = parsed_df.filter(is_valid).select(
            *metadata_cols, *FEED_FIELDS["behavior"]
        )
        return self._append(batch, "events", events).result()

    def _append(
        self, batch: MicroBatch, table: str, records: DataFrame
    ) -> Future[DataFrame]:
        if KafkaTopic.at(self.address):
            # Spark reads each Kafka offset once, so only folder sources need deduplication.
            return batch.append(table, records, period="append_day")
        return batch.append_new(
            table, records.distinct(), POSITION_COLUMNS, period="append_day"
        )

    def _folder_stream(self, spark: SparkSession, output: str, run: Run) -> DataFrame:
        options = {"recursiveFileLookup": "true"}
        records = read_table_stream(spark, self.address, "behavior_topic", **options)
        tables = Output(spark, output)
        if self.from_latest and not tables.has("events"):
            backlog_df = spark.read.schema(SCHEMAS["behavior_topic"]).parquet(
                self.address, **options
            )
            max_offsets = backlog_df.groupBy("topic_partition").agg(
                F.max("topic_offset").alias("skipped_to")
            )
            with MicroBatch(tables, 0, backlog_df) as initial_batch:
                initial_batch.append("skipped_offsets", max_offsets)
        if not tables.has("skipped_offsets"):
            return records
        joined = records.join(tables.read("skipped_offsets"), "topic_partition", "left")
        is_new = coalesce(col("topic_offset") > col("skipped_to"), lit(True))
        return joined.filter(is_new).drop("skipped_to")


@resumable()
def load_behavior_topic(
    spark: SparkSession, source: str, output: str, *, run: Run = CATCH_UP
) -> Output:
    """Load the behavior topic into a typed table, deduplicating redelivered records.

    Writes ``events`` and ``quarantine``, both partitioned by the broker's append date.
    """
    consumer = BehaviorConsumer(source)
    return run_batches(consumer.stream(spark, output, run), consumer.land, output, run)
