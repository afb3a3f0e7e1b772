"""Streaming jobs that maintain the ranking of most viewed items."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillstream.functions.events import is_item_view
from tillstream.functions.time import ZERO_DURATION, MICROSECOND, shift_timestamp
from tillstream.ingest.consuming import BehaviorConsumer
from tillstream.items.rankings import (
    LAST_HOUR,
    TOP_ITEMS,
    format_item_leaderboards,
    item_views,
    rank_panes_with_sql,
    count_view_panes_with_sql,
)
from tillstream.operators.ranking import diff_rows
from tillstream.operators.windows import SlidingWindows, clip
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.event_time import MAX_EVENT_TIME, WatermarkProgress
from tillstream.streaming.inputs import read_feed_stream, filter_well_formed
from tillstream.streaming.late_lines import ingest_lines
from tillstream.streaming.output import Output
from tillstream.streaming.resuming import resumable
from tillstream.streaming.runner import CATCH_UP, Run, run_batches


@resumable("window", "slide", "top")
def hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = LAST_HOUR.size,
    slide: timedelta = LAST_HOUR.slide,
    top: int = TOP_ITEMS,
    disorder: timedelta = ZERO_DURATION,
    from_latest: bool = False,
    group: str | None = None,
    kafka_properties: Mapping[str, str] | None = None,
    run: Run = CATCH_UP,
) -> Output:
    """Consume the behavior topic and publish the most viewed items of each window as it closes.

    ``source`` is a ``kafka://servers/topic`` URI or a directory of records. Writes ``events``,
    ``counts``, ``ranking``, ``leaderboards`` and ``quarantine``. A view that arrives after some of
    its windows have closed still counts in the open ones, and is recorded in ``late``.
    """
    windows = SlidingWindows(window, slide)
    consumer = BehaviorConsumer(source, from_latest, group, kafka_properties)

    def process_batch(batch: MicroBatch) -> None:
        events = consumer.land(batch)
        progress = WatermarkProgress.of(batch, events, disorder=disorder)
        views = item_views(events)
        progress.note_late(views, windows)
        closed_counts = batch.cache(progress.close(windows, views, ["item_id"]))
        batch.append("counts", windows.expand(closed_counts))
        ranking = batch.append(
            "ranking", windows.top(closed_counts, "item_id", top)
        ).result()
        batch.append("leaderboards", format_item_leaderboards(ranking))

    return run_batches(consumer.stream(spark, output, run), process_batch, output, run)


@resumable("window", "slide", "top")
def hot_items_sql(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window: timedelta = LAST_HOUR.size,
    slide: timedelta = LAST_HOUR.slide,
    top: int = TOP_ITEMS,
    disorder: timedelta = ZERO_DURATION,
    view: str = "shopper_events",
    run: Run = CATCH_UP,
) -> Output:
    """Expose behavior files to SQL and maintain the item ranking as an add/retract changelog.

    Open windows are ranked too, and their rows are retracted when new views change them. The
    temporary view ``view`` holds all ingested events. Writes ``events``, ``changelog``, ``late``
    and ``quarantine``.
    """
    windows = SlidingWindows(window, slide)

    def register_temp_view(tables: Output) -> None:
        if tables.has("events"):
            tables.read("events").createOrReplaceTempView(view)

    def process_batch(batch: MicroBatch) -> None:
        progress, views = ingest_lines(
            batch, ["behavior"], disorder, reads=is_item_view(), windows=windows
        )
        events_write = batch.append(
            "events", filter_well_formed(batch.rows).drop("feed")
        )
        panes = count_view_panes_with_sql(views, windows, batch.carried("panes"))
        progress.carry(
            "panes", clip(panes, progress.closed_windows(windows).stop, MAX_EVENT_TIME)
        )
        ranking = rank_panes_with_sql(panes, windows, top)
        window_max_ts = shift_timestamp("window_end", -MICROSECOND)
        current = batch.cache(ranking.filter(~progress.had_passed(window_max_ts)))
        published = batch.with_carried("open_ranking", current.limit(0))
        batch.append("changelog", diff_rows(published, current))
        progress.carry(
            "open_ranking", current.filter(~progress.has_passed(window_max_ts))
        )
        events_write.result()
        register_temp_view(batch.output)

    tables = run_batches(
        read_feed_stream(spark, source, "behavior", run), process_batch, output, run
    )
    register_temp_view(tables)
    return tables


def replay_changelog(changelog: DataFrame) -> DataFrame:
    """Return the ranking rows that remain after applying all additions and retractions."""
    net_count = F.sum(when(col("is_add"), 1).otherwise(-1))
    totals = changelog.groupBy("window_end", "rn", "item_id", "cnt").agg(
        net_count.alias("balance")
    )
    return totals.filter(col("balance") > 0).drop("balance")
