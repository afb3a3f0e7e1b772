"""Top-N rankings, leaderboard formatting and ranking diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
)

from tillstream.functions.time import format_utc_timestamp

# Leaderboard layout: a header, one line per rank, and a separator line.
HEADER_FORMAT = "%s: %s\n"
ENTRY_FORMAT = "NO%d: \t%s = %s\t%s = %d\n"
FOOTER = "\n" + "=" * 46 + "\n\n"


def top_n(
    df: DataFrame, group_cols: Sequence[str], key: str, n: int, by: str = "cnt"
) -> DataFrame:
    """Return the ``n`` rows per group with the largest ``by``, with their 1-based rank ``rn``.

    Ties are broken by the smaller ``key``. Spark also applies the limit before the shuffle, so a
    large group shuffles only ``n`` rows per task.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(by), key)
    ranked_df = df.withColumn("rn", row_number().over(rank_window)).filter(
        col("rn") <= n
    )
    return ranked_df.withColumn("rn", col("rn").cast("bigint"))


def leaderboards(
    ranking_df: DataFrame,
    key: str,
    key_label: str,
    count_label: str,
    window_label: str = "Window end",
) -> DataFrame:
    """Format a ``(window_end, rn, key, cnt)`` top-N ranking as one ``report`` string per window."""
    entry = format_string(
        ENTRY_FORMAT,
        "rn",
        lit(key_label),
        col(key).cast("string"),
        lit(count_label),
        "cnt",
    )
    entries = sort_array(collect_list(struct("rn", entry.alias("text"))))["text"]
    header = format_string(
        HEADER_FORMAT, lit(window_label), format_utc_timestamp("window_end")
    )
    report = concat(header, array_join(entries, ""), lit(FOOTER))
    return ranking_df.groupBy("window_end").agg(report.alias("report"))


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two row sets; ``is_add`` marks rows from ``after_df``."""
    union_df = before_df.withColumn("is_add", lit(False)).unionByName(
        after_df.withColumn("is_add", lit(True))
    )
    return (
        union_df.groupBy(*after_df.columns)
        .agg(F.max("is_add").alias("is_add"), count("*").alias("_sides"))
        .filter(col("_sides") == 1)
        .drop("_sides")
    )
