"""Read plain text files as numbered lines.

Files are identified by their path relative to the source directory, so files with the same name in
different subdirectories do not collide.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    try_element_at,
    url_decode,
)

from tillstream.operators.joins import salted_lookup_join
from tillstream.operators.timeline import Timeline, sum_before
from tillstream.plans.lineage import materialize
from tillstream.sources.files import GLOB_CHARACTER_PATTERN, FilePath

# Start offset of the file split that a line was read from. Spark reads each split in one task.
SPLIT_COLUMN = "_split"


def origin_columns(spark: SparkSession, source: str, feed: str | None) -> list[Column]:
    """Build the ``feed`` and ``file_name`` columns for a file source.

    If ``feed`` is ``None``, it is inferred from the name of each file's parent directory.
    """
    encoded_path = regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?/", "")
    path_parts = split(url_decode(replace(encoded_path, lit("+"), lit("%2B"))), "/")
    relative_parts = F.slice(
        path_parts, FilePath(spark, source).folder_depth() + 1, size(path_parts)
    )
    return [
        (try_element_at(path_parts, lit(-2)) if feed is None else lit(feed)).alias(
            "feed"
        ),
        array_join(relative_parts, "/").alias("file_name"),
    ]


def list_files(spark: SparkSession, source: str, feed: str | None) -> DataFrame:
    """Recursively list non-empty files as ``(feed, file_name, uri)`` without opening them."""
    files = spark.read.load(str(source), "binaryFile", recursiveFileLookup=True)
    uri = col("_metadata.file_path").alias("uri", metadata={})
    return files.select(*origin_columns(spark, source, feed), uri)


def read_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read exactly the given files as text, escaping any glob characters in their paths."""
    return spark.read.text(
        [re.sub(GLOB_CHARACTER_PATTERN, r"\\\g<0>", unquote(uri)) for uri in uris]
    )


def to_line_table(
    text_df: DataFrame, source: str, feed: str | None = None
) -> DataFrame:
    """Convert text read from ``source`` to the line table schema, with a null ``seq``."""
    return text_df.select(
        lit(None).cast("bigint").alias("seq"),
        *origin_columns(text_df.sparkSession, source, feed),
        col("value").alias("line"),
        col("_metadata.file_block_start").alias(SPLIT_COLUMN, metadata={}),
    )


def number_lines(
    lines: DataFrame, first_seq: int = 0, *, per_file: bool = False
) -> DataFrame:
    """Assign ``seq`` to unshuffled :func:`to_line_table` rows, ordered by file and line position.

    Split boundaries depend on the number of executors and may differ between scans, so the lines
    are materialized once and that copy is numbered.
    """
    split_keys = [
        name for name in ("feed", "file_name", SPLIT_COLUMN) if name in lines.columns
    ]
    indexed = materialize(lines.withColumn("_index", monotonically_increasing_id()))
    split_stats = indexed.groupBy(split_keys).agg(
        F.min("_index").alias("_first"), count("*").alias("_n")
    )
    if per_file:
        running_count = F.sum("_n").over(
            Window.partitionBy("file_name").orderBy(SPLIT_COLUMN)
        )
        split_offsets = split_stats.withColumn("_start", running_count - col("_n"))
    else:
        ordered_splits = split_stats.orderBy(split_keys).withColumn(
            "_place", monotonically_increasing_id()
        )
        split_offsets = Timeline(materialize(ordered_splits), [], ["_place"]).scan(
            _start=sum_before(col("_n"))
        )
    seq = col("_index") - col("_first") + col("_start") + first_seq
    numbered = salted_lookup_join(
        indexed, materialize(split_offsets), split_keys
    ).withColumn("seq", seq)
    return numbered.select(*lines.columns).drop(SPLIT_COLUMN)
