"""Streaming job that applies the daily click cap and counts billable clicks per province."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.ads.cap import (
    CAP_KEYS,
    DEFAULT_CAP,
    ClickCap,
    daily_counts,
    add_click_numbers,
    warnings,
)
from tillstream.ads.reports import LAST_HOUR
from tillstream.functions.time import ZERO_DURATION
from tillstream.operators.windows import SlidingWindows
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import read_feed_stream
from tillstream.streaming.late_lines import ingest_lines
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches


@resumable("max_clicks", "zone", "window", "slide")
def ad_clicks(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    max_clicks: int = DEFAULT_CAP.max_clicks,
    zone: str = DEFAULT_CAP.zone,
    window: timedelta = LAST_HOUR.size,
    slide: timedelta = LAST_HOUR.slide,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Cap daily clicks per user and ad, and count billable clicks per province and window.

    Writes ``counts``, ``warnings``, ``late`` and ``quarantine``. A late click is always numbered
    after the clicks already processed and can trigger a warning, but is counted only in windows
    that are still open.
    """
    cap = ClickCap(max_clicks, zone)
    windows = SlidingWindows(window, slide)

    def process_batch(batch: MicroBatch) -> None:
        progress, clicks = ingest_lines(
            batch, ["ad_click"], disorder, windows=windows, with_dropped=True
        )
        numbered = number_clicks_incrementally(
            batch, progress.in_order("held_clicks", clicks), cap
        )
        batch.append("warnings", warnings(numbered, cap))
        billable = numbered.filter(cap.is_billable())
        window_ranges = progress.close(
            windows, billable, ["province"], col("watermark")
        )
        batch.append("counts", windows.expand(window_ranges))

    return run_batches(
        read_feed_stream(spark, source, "ad_click", run), process_batch, output, run
    )


def number_clicks_incrementally(
    batch: MicroBatch, clicks: DataFrame, cap: ClickCap
) -> DataFrame:
    """Number a micro-batch's clicks, continuing from the ``daily_counts`` state table.

    Reads state only for the days present in ``clicks``, and upserts only the affected keys.
    """
    prior_counts = batch.earlier("daily_counts", daily_counts(clicks, cap), CAP_KEYS)
    numbered = batch.cache(add_click_numbers(clicks, cap, prior_counts))
    updated_counts = numbered.groupBy(*CAP_KEYS).agg(F.max("click_no").alias("clicks"))
    batch.upsert("daily_counts", updated_counts, CAP_KEYS, period="click_day")
    return numbered
