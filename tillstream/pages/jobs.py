"""Streaming job that ranks web pages and corrects the rankings for late requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.functions.time import shift_timestamp
from tillstream.operators.lateness import lateness_status, with_arrival_watermark
from tillstream.operators.ranking import leaderboards
from tillstream.operators.windows import SlidingWindows, clip, merge_spans
from tillstream.pages.lateness import DEFAULT_PUBLICATION_POLICY
from tillstream.pages.rankings import HIT_COUNT_WINDOWS, TOP_PAGES, hits, is_get_request
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import MAX_EVENT_TIME, WatermarkProgress
from tillstream.streaming.inputs import read_access_log_stream, quarantine
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches


@resumable("window", "slide", "top", "lateness", "assets", "zone")
def hot_pages(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = HIT_COUNT_WINDOWS.size,
    slide: timedelta = HIT_COUNT_WINDOWS.slide,
    top: int = TOP_PAGES,
    disorder: timedelta = DEFAULT_PUBLICATION_POLICY.disorder,
    lateness: timedelta = DEFAULT_PUBLICATION_POLICY.lateness,
    assets: bool = True,
    zone: str = "UTC",
    run: Run = CATCH_UP,
) -> Output:
    """Rank the most requested URLs in an access log per sliding window, correcting for late data.

    A window is published when it closes and accepts corrections for ``lateness`` after that. Each
    record's watermark is derived from the preceding records, so the result does not depend on
    micro-batch boundaries. Appends to ``requests`` and ``quarantine``, upserts ``counts``,
    ``ranking`` and ``leaderboards``, and writes GET requests that are too late for all their
    windows to ``late``.
    """
    windows = SlidingWindows(window, slide)

    def process_batch(batch: MicroBatch) -> None:
        requests = quarantine(batch)
        batch.append("requests", requests)
        progress = WatermarkProgress.of(batch, requests, disorder=disorder)
        watermarked = with_arrival_watermark(
            requests, disorder, at_least=progress.previous_watermark()
        )
        get_requests = batch.cache(watermarked.filter(is_get_request()))
        is_too_late = lateness_status(windows, lateness) == "too_late"
        batch.append("late", get_requests.filter(is_too_late).drop("watermark"))

        spans = windows.spans(
            hits(get_requests, assets), ["url"], shift_timestamp("watermark", -lateness)
        )
        ranges = batch.cache(
            _count_closed_window_ranges(progress, spans, windows, lateness)
        )
        changed_ranges = _filter_changed_ranges(
            ranges, progress.closed_windows(windows)
        )
        batch.upsert("counts", windows.expand(changed_ranges), ["window_end", "url"])
        ranking = windows.top(ranges.drop("new_cnt"), "url", top)
        ranking = batch.upsert("ranking", ranking, ["window_end"]).result()
        batch.upsert(
            "leaderboards", leaderboards(ranking, "url", "url", "hits"), ["window_end"]
        )

    return run_batches(
        read_access_log_stream(spark, source, zone, run), process_batch, output, run
    )


def _count_closed_window_ranges(
    progress: WatermarkProgress,
    spans: DataFrame,
    windows: SlidingWindows,
    lateness: timedelta,
) -> DataFrame:
    """Update the span state and count hits in the closed windows this batch could change.

    ``new_cnt`` is the current batch's contribution to each count.
    """
    all_spans = progress.batch.with_carried(
        "open_spans", spans.withColumn("new_cnt", col("cnt"))
    )
    closed = progress.closed_windows(windows)
    expired = progress.closed_windows(windows, lateness)
    unexpired_spans = merge_spans(
        clip(all_spans, expired.stop, MAX_EVENT_TIME), ["url"]
    )
    progress.carry("open_spans", unexpired_spans.withColumn("new_cnt", lit(0)))
    closed_spans = clip(all_spans, expired.start, closed.stop - 1)
    return windows.stretches(closed_spans, ["url"], spread=progress.is_backlog)


def _filter_changed_ranges(ranges: DataFrame, newly_closed: range) -> DataFrame:
    """Return ranges with new hits, plus the previously unpublished parts of the other ranges."""
    has_new_hits = col("new_cnt") > 0
    unpublished = clip(ranges.filter(~has_new_hits), newly_closed.start, MAX_EVENT_TIME)
    return ranges.filter(has_new_hits).unionByName(unpublished).drop("new_cnt")
