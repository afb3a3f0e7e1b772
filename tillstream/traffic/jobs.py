"""Streaming jobs that count page views and visitors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillstream.functions.events import has, is_item_view
from tillstream.functions.time import (
    HOUR,
    ZERO_DURATION,
    MICROSECOND,
    period_end,
    period_number,
    shift_timestamp,
    utc_date,
)
from tillstream.operators.windows import SlidingWindows
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import WatermarkProgress
from tillstream.streaming.inputs import read_feed_stream, read_table_stream
from tillstream.streaming.late_lines import ingest_lines
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, StreamJob, run_batches
from tillstream.traffic.bitmaps import (
    DEFAULT_BITMAP_BITS,
    count_set_bits,
    merge_bitmap_words,
    build_visitor_masks,
)
from tillstream.traffic.sketches import estimate_visitors


@resumable("window")
def page_views(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = HOUR,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Stream behavior files and write each window's page view count when the window closes.

    Writes ``page_views``, ``late`` and ``quarantine``. A late view counts if its window is open.
    """

    def process_batch(batch: MicroBatch) -> None:
        progress, views = _ingest_views(batch, window, disorder)
        _write_closed_windows(progress, "page_views", views, "pv")

    return run_batches(
        read_feed_stream(spark, source, "behavior", run), process_batch, output, run
    )


@resumable("window")
def unique_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = HOUR,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Stream behavior files and write each window's exact visitor count when the window closes.

    Writes ``visitors``, ``late`` and ``quarantine``. A late view counts if its window is open. The
    ``seen`` state table deduplicates visitors across micro-batches for windows that remain open.
    """
    dedup_keys = ["window_end", "user_id"]

    def process_batch(batch: MicroBatch) -> None:
        progress, views = _ingest_views(batch, window, disorder)
        visitors = views.select(
            *dedup_keys, period_number("ts", window).alias("window")
        ).distinct()
        new_visitors = batch.unknown_to("seen", visitors, dedup_keys)
        progress.keep("seen", new_visitors.filter(_is_window_open(progress)), "window")
        _write_closed_windows(progress, "visitors", new_visitors, "uv")

    return run_batches(
        read_feed_stream(spark, source, "behavior", run), process_batch, output, run
    )


@resumable("window", "bits")
def bitmap_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = HOUR,
    bits: int = DEFAULT_BITMAP_BITS,
    disorder: timedelta = ZERO_DURATION,
    run: Run = CATCH_UP,
) -> Output:
    """Maintain a running visitor count per window, using a bitmap of at most ``bits`` bits each.

    Upserts ``visitors`` on every micro-batch, and writes ``late`` and ``quarantine``. A window's
    bitmap is evicted from state when the window closes.
    """

    def process_batch(batch: MicroBatch) -> None:
        progress, views = _ingest_views(batch, window, disorder)
        words = batch.with_carried("bitmaps", build_visitor_masks(views, window, bits))
        bitmaps = batch.cache(merge_bitmap_words(words))
        batch.upsert("visitors", count_set_bits(bitmaps), ["window_end"])
        progress.carry("bitmaps", bitmaps.filter(_is_window_open(progress)))

    return run_batches(
        read_feed_stream(spark, source, "behavior", run), process_batch, output, run
    )


@resumable("window")
def estimated_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = HOUR,
    run: Run = CATCH_UP,
) -> Output:
    """Estimate visitors per window from typed behavior events, including arbitrarily late ones.

    Upserts ``visitors``. The state is one sketch per window, about 140 MB for a year of hourly
    windows.
    """
    job = StreamJob(spark, output, run)
    events = read_table_stream(spark, source, "behavior_events")
    job.write("visitors", estimate_visitors(events, window), keys=["window_end"])
    return job.run()


@resumable("window")
def dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = HOUR,
    run: Run = CATCH_UP,
) -> Output:
    """Maintain a live table of each window's views, exact visitor count and most-viewed item.

    Upserts ``dashboard``. The ``item_views`` and ``visitors`` tables retain the state needed to
    recompute any window, so arbitrarily late views still update the result.
    """

    def process_batch(batch: MicroBatch) -> None:
        counts = batch.rows.groupBy("day", "window_end", "item_id").agg(
            count("*").alias("cnt")
        )
        visitors = batch.rows.filter(has("user_id")).drop("item_id").distinct()
        new_visitors = batch.append_new(
            "visitors", visitors, ["window_end", "user_id"], period="day"
        )
        item_counts = batch.append("item_views", counts, period="day").result()
        visitor_counts = new_visitors.result().select("window_end", lit(1).alias("uv"))
        existing_rows = batch.earlier("dashboard", item_counts, ["window_end"])
        if existing_rows is not None:
            visitor_counts = visitor_counts.union(
                existing_rows.select("window_end", "uv")
            )
        updates = _build_dashboard_rows(
            batch.with_earlier("item_views", item_counts, ["window_end"]),
            visitor_counts,
        )
        batch.upsert("dashboard", updates, ["window_end"])

    events = read_table_stream(spark, source, "behavior_events").filter(
        is_item_view() & has("ts")
    )
    window_end = period_end("ts", window)
    views = events.select(
        utc_date(window_end).alias("day"),
        window_end.alias("window_end"),
        "user_id",
        "item_id",
    )
    return run_batches(views, process_batch, output, run)


def _ingest_views(
    batch: MicroBatch, window: timedelta, disorder: timedelta
) -> tuple[WatermarkProgress, DataFrame]:
    windows = SlidingWindows(window, window)
    progress, views = ingest_lines(
        batch, ["behavior"], disorder, reads=is_item_view(), windows=windows
    )
    return progress, views.select(
        "user_id", "ts", period_end("ts", window).alias("window_end")
    )


def _is_window_open(progress: WatermarkProgress) -> Column:
    return ~progress.has_passed(shift_timestamp("window_end", -MICROSECOND))


def _write_closed_windows(
    progress: WatermarkProgress, table: str, df: DataFrame, count_col: str
) -> None:
    """Count rows per ``window_end``, write closed windows' totals and keep open ones in state.

    Counts are partially aggregated before the shuffle, so a skewed window needs no salting.
    """
    counts = df.select("window_end", lit(1).alias(count_col))
    per_window = progress.batch.with_carried("open_totals", counts).groupBy(
        "window_end"
    )
    totals = progress.batch.cache(per_window.agg(F.sum(count_col).alias(count_col)))
    progress.batch.append(table, totals.filter(~_is_window_open(progress))).result()
    progress.carry("open_totals", totals.filter(_is_window_open(progress)))


def _build_dashboard_rows(
    item_views: DataFrame, visitor_counts: DataFrame
) -> DataFrame:
    """Aggregate partial item view counts and visitor counts into one row per window."""
    top_item = F.min(
        when(has("item_id"), struct((-col("cnt")).alias("minus_cnt"), "item_id"))
    )
    per_window = (
        item_views.groupBy("window_end", "item_id")
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy("window_end")
        .agg(F.sum("cnt").alias("pv"), top_item.alias("leader"))
    )
    visitor_totals = visitor_counts.groupBy("window_end").agg(F.sum("uv").alias("uv"))
    return per_window.join(visitor_totals, "window_end", "left").select(
        "window_end",
        "pv",
        coalesce("uv", lit(0)).alias("uv"),
        col("leader.item_id").alias("top_item_id"),
        (-col("leader.minus_cnt")).alias("top_item_views"),
    )
