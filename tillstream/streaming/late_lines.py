"""Late data detection for the feed jobs.

A line's ``clock`` is the maximum event time among the lines of its feed that arrived before it.
With multiple feeds, it is the minimum across feeds, once all have produced data. A line is late if
it is behind the clock by at least the allowed delay (``disorder``). Live input is evaluated line by
line, so the result does not depend on batch boundaries. A backlog is treated as arriving all at
once, so none of its lines makes another late.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.text import equals
from tillstream.functions.time import shift_timestamp
from tillstream.operators.timeline import Timeline, max_before
from tillstream.operators.windows import SlidingWindows
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import MIN_EVENT_TIME, WatermarkProgress
from tillstream.streaming.inputs import quarantine


def ingest_lines(
    batch: MicroBatch,
    feeds: Sequence[str],
    disorder: timedelta,
    *,
    reads: Column | None = None,
    windows: SlidingWindows | None = None,
    drop_late: bool = False,
    with_dropped: bool = False,
) -> tuple[WatermarkProgress, DataFrame]:
    """Quarantine a batch's malformed lines, advance the watermark, and record late lines.

    Returns the watermark progress and the events matching the ``reads`` predicate, each with the
    ``watermark`` at its arrival. A late line is dropped if ``drop_late`` is set or all its
    ``windows`` have closed. Dropped lines are only returned if ``with_dropped`` is set. Every late
    line is appended to the ``late`` table, with ``clock``, ``open_windows`` and ``dropped``.
    """
    events = quarantine(batch)
    feed_dfs = [events.filter(equals("feed", feed)) for feed in feeds]
    progress = WatermarkProgress.of(batch, *feed_dfs, disorder=disorder)
    if batch.live:
        events = batch.once(with_clock, events, feeds, progress.clocks)
    else:
        events = events.withColumn(
            "clock", _min_watermark([lit(max_time) for max_time in progress.clocks])
        )
    watermark = shift_timestamp("clock", -disorder)
    if not progress.is_backlog:
        watermark = greatest(watermark, progress.previous_watermark())
    events = (events if reads is None else events.filter(reads)).withColumn(
        "watermark", watermark
    )

    ts = col("ts")
    open_windows = _count_open_windows(windows)
    is_behind_watermark = (ts < col("clock")) & (ts <= col("watermark"))
    is_late = coalesce(progress.had_passed("ts") | is_behind_watermark, lit(False))
    should_drop = lit(drop_late) | open_windows.eqNullSafe(0)
    late_df = events.filter(is_late).withColumns(
        {"open_windows": open_windows, "dropped": should_drop}
    )
    if progress.is_backlog and not batch.live:
        batch.declare("late", late_df.drop("watermark"))
        return progress, events
    batch.append("late", late_df.drop("watermark")).result()
    return progress, events if with_dropped else events.filter(~(is_late & should_drop))


def with_clock(
    events: DataFrame, feeds: Sequence[str], earlier: Sequence[int]
) -> DataFrame:
    """Add the ``clock`` column, seeded with each feed's ``earlier`` maximum in microseconds."""
    running_max_exprs = {
        f"_{feed}_clock": max_before(when(equals("feed", feed), unix_micros("ts")))
        for feed in feeds
    }
    max_times = [
        greatest(name, lit(previous_max))
        for name, previous_max in zip(running_max_exprs, earlier)
    ]
    scanned_df = Timeline(events, [], ["seq"]).scan(**running_max_exprs)
    return scanned_df.withColumn("clock", _min_watermark(max_times)).drop(
        *running_max_exprs
    )


def _min_watermark(max_times: Sequence[Column]) -> Column:
    return timestamp_micros(nullif(array_min(array(*max_times)), lit(MIN_EVENT_TIME)))


def _count_open_windows(windows: SlidingWindows | None) -> Column:
    if windows is None:
        return lit(None).cast("bigint")
    return greatest(
        windows.last_holding("ts") - windows.first_after("watermark") + 1, lit(0)
    )
