"""Batch jobs that process each input file exactly once, even if it is redelivered."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.lineage import materialize, temporary_results
from tillstream.sources.tables import SCHEMAS
from tillstream.sources.text_files import (
    to_line_table,
    list_files,
    number_lines,
    read_files,
)
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.output import Output

FILE = ("feed", "file_name")


class FileSource(Protocol):
    """All files delivered so far, each identified by its ``feed`` and ``file_name``."""

    @property
    def files(self) -> DataFrame:
        """One row per file."""

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return the lines of the given files, using the line table schema."""


@dataclass(frozen=True)
class LineTableSource:
    """A file source backed by a single table of lines."""

    lines: DataFrame

    @cached_property
    def files(self) -> DataFrame:
        """One row per file, from a single scan of the two key columns."""
        return materialize(self.lines.select(*FILE).distinct())

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Filter by file name range, which prunes most old files as new ones tend to sort last."""
        min_name, max_name = files_df.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        in_range = col("file_name").between(min_name, max_name)
        if self.files.filter(in_range).count() == files_df.count():
            return self.lines.filter(in_range)
        return salted_lookup_join(
            self.lines.filter(in_range), files_df, FILE, "left_semi"
        )


@dataclass(frozen=True)
class TextFolderSource:
    """Text files found recursively under ``source``. ``seq`` is the line number within a file."""

    spark: SparkSession
    source: str
    feed: str | None = None

    @cached_property
    def files(self) -> DataFrame:
        """One row per file, from the directory listing."""
        return materialize(list_files(self.spark, self.source, self.feed))

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read only the given files. Their paths are collected, as Spark does to plan a scan."""
        uris = (
            self.files.join(files_df, list(FILE), "left_semi").select("uri").collect()
        )
        if not uris:
            return self.spark.read.schema(SCHEMAS["feed_lines"]).parquet()
        text_df = read_files(self.spark, [uri for (uri,) in uris])
        return number_lines(
            to_line_table(text_df, self.source, self.feed), first_seq=1, per_file=True
        )


def open_file_source(
    spark: SparkSession, source: str, input_format: str, feed: str | None = None
) -> FileSource:
    """Open ``text`` files or a ``parquet`` line table, optionally filtered to one feed."""
    if input_format == "text":
        return TextFolderSource(spark, source, feed)
    if input_format != "parquet":
        raise ValueError(f"input_format must be parquet or text, got {input_format!r}")
    lines_df = spark.read.schema(SCHEMAS["feed_lines"]).parquet(str(source))
    return LineTableSource(
        lines_df if feed is None else lines_df.filter(col("feed") == feed)
    )


@temporary_results()
def process_new_files(
    delivery: FileSource,
    process: Callable[[MicroBatch], object],
    output: str,
    batches: int = 1,
) -> Output:
    """Call ``process`` with the lines of the files not yet processed into ``output``.

    New files are split, in name order, into at most ``batches`` batches, which limits the work
    lost on failure. Each batch first records its files in the ``files`` table. If it is
    interrupted, the next call retries it with the same files before continuing.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    available_files = delivery.files.select(*FILE)
    reader = Output(available_files.sparkSession, output)
    commits_dir = reader.folder / "_checkpoint" / "finished"

    def run_batch(batch_id: int, files_df: DataFrame) -> None:
        with MicroBatch(reader, batch_id, files_df) as batch:
            batch.rows = delivery.lines_of(batch.append("files", files_df).result())
            process(batch)
        (commits_dir / str(batch_id)).write_text_once("")

    num_started = reader.batch_count("files")
    if num_started and not (commits_dir / str(num_started - 1)).exists():
        retry_files = (
            reader.versions("files").filter(f"batch = {num_started - 1}").drop("batch")
        )
        if not retry_files.join(available_files, list(FILE), "left_anti").isEmpty():
            raise ValueError(
                "the input lacks files of the interrupted run; deliver them again"
            )
        run_batch(num_started - 1, retry_files)

    def get_new_files() -> DataFrame:
        if not reader.has("files"):
            return available_files
        return available_files.join(reader.read("files"), list(FILE), "left_anti")

    num_pending = get_new_files().count()
    batch_size = max(1, math.ceil(num_pending / batches))
    # The first run executes a batch even without input, so that the output tables are created.
    for batch_id in range(
        num_started, max(1, num_started + math.ceil(num_pending / batch_size))
    ):
        files_df = get_new_files()
        if batch_size < num_pending:
            files_df = files_df.orderBy("file_name", "feed").limit(batch_size)
        run_batch(batch_id, files_df)
    return reader
