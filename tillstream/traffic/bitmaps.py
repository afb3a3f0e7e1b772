"""Approximate visitor counts using a fixed-size bitmap, with each user hashed to one bit.

Users whose hashes collide count as one, so the result never exceeds the exact count. Bitmaps are
stored sparsely, one non-zero 64-bit word per row, which distributes them across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
)

from tillstream.functions.hashing import bitmap_offset
from tillstream.functions.time import HOUR, floor_div, period_end
from tillstream.traffic.counts import filter_valid_views

DEFAULT_BITMAP_BITS = 2**29
AUDIT_BITMAP_SIZES = (2**6, 2**12, 2**18, 2**24, 2**29)
WORD_BITS = 64


def build_visitor_masks(
    views: DataFrame, window: timedelta = HOUR, bits: int = DEFAULT_BITMAP_BITS
) -> DataFrame:
    """Return ``(window_end, word, mask)`` for the bit each view sets in its window's bitmap."""
    offsets = views.select(
        period_end("ts", window).alias("window_end"),
        bitmap_offset(col("user_id"), bits).alias("offset"),
    )
    bit_index = (col("offset") % WORD_BITS).cast("int")
    return offsets.select(
        "window_end",
        floor_div(col("offset"), WORD_BITS).alias("word"),
        call_function("shiftleft", lit(1).cast("bigint"), bit_index).alias("mask"),
    )


def merge_bitmap_words(words: DataFrame) -> DataFrame:
    """Merge the masks for each window and word with a bitwise OR."""
    return words.groupBy("window_end", "word").agg(bit_or("mask").alias("mask"))


def count_set_bits(bitmaps: DataFrame) -> DataFrame:
    """Count the set bits in each window's merged words and return ``(window_end, uv)``."""
    return bitmaps.groupBy("window_end").agg(F.sum(bit_count("mask")).alias("uv"))


def audit_bitmap_sizes(
    events: DataFrame,
    sizes: Sequence[int] = AUDIT_BITMAP_SIZES,
    window: timedelta = HOUR,
) -> DataFrame:
    """Return the exact visitor count and the bitmap's undercount per window and bitmap size."""
    visitors = filter_valid_views(events).select(
        period_end("ts", window).alias("window_end"), "user_id"
    )
    # Hash once: the offset for each size can be derived from the offset for a common multiple.
    offset = bitmap_offset(col("user_id"), math.lcm(*sizes))
    return (
        visitors.distinct()
        .withColumn("offset", offset)
        .withColumn("bits", explode(lit(list(sizes)).cast("array<bigint>")))
        .groupBy("window_end", "bits", col("offset") % col("bits"))
        .agg(count("*").alias("users"))
        .groupBy("window_end", "bits")
        .agg(F.sum("users").alias("uv"), count("*").alias("bitmap_uv"))
        .withColumn("missed", col("uv") - col("bitmap_uv"))
    )
