"""Per-row watermarks and late-data classification based on arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when

from tillstream.functions.time import ZERO_DURATION, shift_timestamp
from tillstream.operators.timeline import Timeline, max_before
from tillstream.operators.windows import SlidingWindows


def with_arrival_watermark(
    events_df: DataFrame,
    watermark_delay: timedelta = ZERO_DURATION,
    keys: Sequence[str] = (),
    at_least: Column | None = None,
) -> DataFrame:
    """Add ``watermark``, the max ``ts`` of rows with a smaller ``seq``, minus ``watermark_delay``.

    Unlike the Structured Streaming watermark, it advances per row, so it does not depend on batch
    boundaries. It is null for the first row unless ``at_least`` supplies the watermark carried
    over from earlier input.
    """
    scanned_df = Timeline(events_df, keys, ["seq"]).scan(
        watermark=max_before(shift_timestamp("ts", -watermark_delay))
    )
    if at_least is None:
        return scanned_df
    return scanned_df.withColumn("watermark", greatest("watermark", at_least))


def lateness_status(windows: SlidingWindows, allowed_lateness: timedelta) -> Column:
    """Classify a row's lateness from its ``ts`` and ``watermark``.

    A row is ``on_time`` if none of its windows had closed, ``too_late`` if all had been closed for
    at least ``allowed_lateness`` and no longer accepted updates, and ``late`` otherwise.
    """
    first_window_end = windows.end_of(windows.first_after("ts"))
    last_window_end = windows.end_of(windows.last_holding("ts"))
    return (
        when(
            shift_timestamp(last_window_end, allowed_lateness) <= col("watermark"),
            "too_late",
        )
        .when(first_window_end <= col("watermark"), "late")
        .otherwise("on_time")
    )
