"""Jobs that parse raw lines into typed tables and quarantine malformed input."""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, regexp_replace, when

from tillstream.functions.text import equals
from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.lineage import materialize
from tillstream.sources.feeds import FEED_FIELDS, validate_feed_lines, with_typed_fields
from tillstream.sources.tables import write_table
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.deliveries import (
    FILE,
    TextFolderSource,
    open_file_source,
    process_new_files,
)
from tillstream.streaming.inputs import (
    read_access_log_stream,
    enforce_strict_mode,
    read_line_stream,
    malformed,
    quarantine,
)
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches


@resumable()
def load_feeds(
    spark: SparkSession, source: str, output: str, *, run: Run = CATCH_UP
) -> Output:
    """Load the lines of the five feeds into one typed table per feed.

    Writes ``behavior``, ``ad_click``, ``login``, ``order``, ``receipt`` and ``quarantine``. Text
    input requires one folder per feed, named after the feed.
    """

    def process_batch(batch: MicroBatch) -> None:
        validated_df = batch.cache(batch.rows)
        batch.append("quarantine", malformed(validated_df)).result()
        for feed in FEED_FIELDS:
            batch.append(feed, _extract_feed_events(validated_df, feed))

    lines = enforce_strict_mode(
        validate_feed_lines(read_line_stream(spark, source, None, run)), "line", run
    )
    return run_batches(lines, process_batch, output, run)


def all_feeds(tables: Output) -> DataFrame:
    """Union the typed tables written by :func:`load_feeds`, filling missing columns with nulls."""
    feed_dfs = [tables.read(feed) for feed in FEED_FIELDS]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    )
    return combined_df.select(
        *dict.fromkeys(["seq", "feed", "ts", *chain(*FEED_FIELDS.values())])
    )


@resumable("zone")
def load_access_log(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    zone: str = "UTC",
    run: Run = CATCH_UP,
) -> Output:
    """Load a web server access log with timestamps in ``zone`` into a typed table.

    Writes ``requests`` and ``quarantine``.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.append("requests", quarantine(batch))

    return run_batches(
        read_access_log_stream(spark, source, zone, run), process_batch, output, run
    )


def write_rejects(lines: DataFrame, output: str) -> DataFrame:
    """Write malformed feed lines partitioned by reason, so that their producers can fix them."""
    return write_table(malformed(validate_feed_lines(lines)), output, ["reason"])


@resumable()
def load_feeds_strictly(
    spark: SparkSession, source: str, output: str, *, input_format: str = "parquet"
) -> Output:
    """Load only the files in which every line is well-formed.

    Writes one typed table per feed and ``load_log``, with one row per file. ``loaded_rows`` is
    counted from the written tables. Each file is validated once, so a fixed file needs a new name.
    """

    def process_batch(batch: MicroBatch) -> None:
        validated_df = batch.cache(validate_feed_lines(batch.rows))
        statuses = materialize(_compute_file_statuses(validated_df))
        valid_df = salted_lookup_join(
            validated_df, statuses.filter(equals("status", "loaded")), FILE, "left_semi"
        )
        futures = [
            batch.append(feed, _extract_feed_events(valid_df, feed))
            for feed in FEED_FIELDS
        ]
        loaded_df = reduce(
            DataFrame.union, [future.result().select(*FILE) for future in futures]
        )
        counts = loaded_df.groupBy(*FILE).agg(count("*").alias("loaded_rows"))
        load_log = statuses.join(counts, list(FILE), "left").fillna(0, "loaded_rows")
        batch.append("load_log", load_log)

    return process_new_files(
        open_file_source(spark, source, input_format), process_batch, output
    )


@resumable()
def land_text_files(spark: SparkSession, source: str, output: str) -> Output:
    """Incrementally load a directory tree of text files into a raw table.

    Writes ``lines``, which stores each line once with its path and line number, and ``load_log``,
    with one row per file. Previously loaded files are not reopened.
    """

    def process_batch(batch: MicroBatch) -> None:
        lines = batch.rows.selectExpr("file_name AS path", "seq AS line_no", "line")
        written_df = batch.append("lines", lines).result()
        batch.append(
            "load_log", written_df.groupBy("path").agg(count("*").alias("line_count"))
        )

    return process_new_files(
        TextFolderSource(spark, source, feed="raw"), process_batch, output
    )


def merge_rotated_logs(tables: Output) -> DataFrame:
    """Concatenate each folder's loaded files in name order into ``(folder, line_no, line)``."""
    files = tables.read("load_log").withColumn(
        "folder", regexp_replace("path", "/?[^/]*$", "")
    )
    running_total = F.sum("line_count").over(
        Window.partitionBy("folder").orderBy("path")
    )
    file_offsets = files.withColumn("before", running_total - col("line_count"))
    lines = salted_lookup_join(tables.read("lines"), file_offsets, ["path"])
    return lines.selectExpr("folder", "before + line_no AS line_no", "line")


def _extract_feed_events(validated_df: DataFrame, feed: str) -> DataFrame:
    valid_df = validated_df.filter(equals("feed", feed) & isnull("reason"))
    return with_typed_fields(valid_df, feed).select("seq", *FILE, *FEED_FIELDS[feed])


def _compute_file_statuses(validated_df: DataFrame) -> DataFrame:
    file_stats = validated_df.groupBy(*FILE).agg(
        count("*").alias("line_count"),
        count("reason").alias("bad_lines"),
        F.min(when(isnotnull("reason"), col("seq"))).alias("first_bad_seq"),
    )
    status = when(col("bad_lines") == 0, "loaded").otherwise("failed")
    return file_stats.withColumn("status", status)
