"""Streaming readers for the shop's inputs, and quarantine handling for malformed records."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    make_valid_utf8,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillstream.sources.access_log import parse_access_lines
from tillstream.sources.feeds import parse_feed_lines
from tillstream.sources.files import FilePath
from tillstream.sources.tables import SCHEMAS
from tillstream.sources.text_files import to_line_table
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.runner import Run

QUARANTINE_COLUMNS = ("seq", "feed", "file_name", "line", "reason")


def read_table_stream(
    spark: SparkSession, source: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet file or directory ``source`` using the schema of ``table``."""
    reader = _create_stream_reader(spark).schema(SCHEMAS[table]).options(**options)
    return reader.parquet(_stream_path(spark, source))


def read_line_stream(
    spark: SparkSession, source: str, feed: str | None, run: Run
) -> DataFrame:
    """Stream raw lines from a line table or text files, optionally filtered to one feed."""
    if run.input_format == "text":
        return _text_stream(spark, source, feed)
    lines_df = read_table_stream(spark, source, "feed_lines")
    return lines_df if feed is None else lines_df.filter(col("feed") == feed)


def read_feed_stream(
    spark: SparkSession, source: str, feed: str, run: Run
) -> DataFrame:
    """Stream and parse one feed. Only malformed rows retain the raw ``line``."""
    return apply_malformed_policy(
        parse_feed_lines(read_line_stream(spark, source, feed, run), feed), "line", run
    )


def read_access_log_stream(
    spark: SparkSession, source: str, timezone: str, run: Run
) -> DataFrame:
    """Stream and parse a web server access log. Only malformed rows retain the raw ``line``."""
    if run.input_format == "text":
        lines_df = _text_stream(spark, source, None).drop("feed")
    else:
        lines_df = read_table_stream(spark, source, "access_lines")
    return apply_malformed_policy(parse_access_lines(lines_df, timezone), "line", run)


def enforce_strict_mode(validated_df: DataFrame, raw_col: str, run: Run) -> DataFrame:
    """In strict mode, fail on a malformed row and quote its ``raw_col``. Otherwise a no-op."""
    if not run.strict:
        return validated_df
    raw_text = make_valid_utf8(col(raw_col).cast("string"))
    error = raise_error(format_string("malformed input (%s): %s", "reason", raw_text))
    return validated_df.withColumn(
        "reason", when(isnotnull("reason"), error).cast("string")
    )


def apply_malformed_policy(parsed_df: DataFrame, raw_col: str, run: Run) -> DataFrame:
    """Apply :func:`enforce_strict_mode`, and retain ``raw_col`` only for rows to quarantine."""
    return enforce_strict_mode(parsed_df, raw_col, run).withColumn(
        raw_col, when(isnotnull("reason"), col(raw_col))
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as typed events."""
    return parsed_df.filter(isnull("reason")).drop("file_name", "line", "reason")


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with the failure ``reason``."""
    columns = [name for name in QUARANTINE_COLUMNS if name in parsed_df.columns]
    return parsed_df.filter(isnotnull("reason")).select(*columns)


def quarantine(batch: MicroBatch) -> DataFrame:
    """Append a batch's malformed lines to the ``quarantine`` table and return its valid events.

    The batch's rows are cached, so each line is parsed only once.
    """
    parsed_df = batch.cache(batch.rows)
    batch.append("quarantine", malformed(parsed_df)).result()
    return filter_well_formed(parsed_df)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest it has seen.
    return spark.readStream.option("maxFileAge", "36500d")


def _text_stream(spark: SparkSession, source: str, feed: str | None) -> DataFrame:
    text_df = _create_stream_reader(spark).text(
        _stream_path(spark, source), recursiveFileLookup=True
    )
    return to_line_table(text_df, source, feed)


def _stream_path(spark: SparkSession, source: str) -> str:
    """Convert a single file path to a glob, since file streams require a directory or a glob."""
    if FilePath(spark, source).is_file():
        return re.sub(r"([^/]+)$", r"{\1}", str(source))
    return str(source)
