"""Streaming job that counts app marketing events per channel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession

from tillstream.functions.events import has
from tillstream.functions.text import equals
from tillstream.functions.time import DAY, ZERO_DURATION, SECOND, shift_timestamp
from tillstream.operators.windows import SlidingWindows
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import WatermarkProgress
from tillstream.streaming.inputs import read_table_stream
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches


@resumable("window", "slide", "excluded_behavior")
def app_channels(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = DAY,
    slide: timedelta = 5 * SECOND,
    excluded_behavior: str = "uninstall",
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Count app events per channel, behavior and sliding window, ignoring ``excluded_behavior``.

    Writes results to ``counts`` and rows with a null timestamp to ``untimed``. An event that arrives
    after some of its windows have closed still counts in the open ones and is recorded in ``late``.
    """
    windows = SlidingWindows(window, slide)

    def process_batch(batch: MicroBatch) -> None:
        batch.append("untimed", batch.rows.filter(~has("ts")))
        progress = WatermarkProgress.of(batch, batch.rows, disorder=disorder)
        events = batch.rows.filter(has("ts") & ~equals("behavior", excluded_behavior))
        progress.note_late(events, windows)
        counts = windows.expand(
            progress.close(windows, events, ["channel", "behavior"])
        )
        window_start = shift_timestamp("window_end", -window).alias("window_start")
        batch.append("counts", counts.select(window_start, "*"))

    return run_batches(
        read_table_stream(spark, source, "app_events"), process_batch, output, run
    )
