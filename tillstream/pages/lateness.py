"""Measure how late requests affect URL counts by replaying stored requests in arrival order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions.events import has
from tillstream.functions.time import MINUTE, SECOND, shift_timestamp
from tillstream.operators.lateness import lateness_status, with_arrival_watermark
from tillstream.operators.timeline import Timeline, sum_before
from tillstream.operators.windows import SlidingWindows
from tillstream.pages.rankings import HIT_COUNT_WINDOWS, TOP_PAGES, hits, is_get_request
from tillstream.plans.lineage import materialize


@dataclass(frozen=True)
class PublicationPolicy:
    """Watermark delay and allowed lateness for publishing and correcting windows.

    The watermark trails the maximum event time seen by ``disorder``. A window is first published
    when the watermark reaches its end, and accepts corrections until the watermark has advanced by
    a further ``lateness``.
    """

    windows: SlidingWindows = HIT_COUNT_WINDOWS
    disorder: timedelta = SECOND
    lateness: timedelta = MINUTE


DEFAULT_PUBLICATION_POLICY = PublicationPolicy()


def label_request_lateness(
    requests: DataFrame, policy: PublicationPolicy = DEFAULT_PUBLICATION_POLICY
) -> DataFrame:
    """Label timestamped GET requests with ``watermark`` and ``status``: on time, late, too late."""
    get_requests = with_arrival_watermark(
        requests.filter(has("ts")), policy.disorder
    ).filter(is_get_request())
    status = lateness_status(policy.windows, policy.lateness)
    return get_requests.select("seq", "url", "ts", "watermark", status.alias("status"))


def compute_count_corrections(
    requests: DataFrame, policy: PublicationPolicy = DEFAULT_PUBLICATION_POLICY
) -> DataFrame:
    """Return ``(seq, window_end, url, cnt)`` for each published count that a late hit increments.

    All counts come from one running sum per URL, ordered by window. Within a window, deltas with a
    null ``seq`` sort first and produce the published count; corrections follow in arrival order.
    """
    deltas = materialize(
        _build_count_deltas(_get_watermarked_hits(requests, policy), policy)
    )
    running_totals = Timeline(deltas, ["url"], ["window", "seq"]).scan(
        before=sum_before(col("change"))
    )
    return running_totals.filter(has("seq")).select(
        "seq",
        policy.windows.end_of(col("window")).alias("window_end"),
        "url",
        (col("before") + 1).alias("cnt"),
    )


def find_ranking_revisions(
    requests: DataFrame,
    policy: PublicationPolicy = DEFAULT_PUBLICATION_POLICY,
    top: int = TOP_PAGES,
) -> DataFrame:
    """Return the ranks at which a window's final ranking differs from the one first published."""
    windows = policy.windows
    watermarked_hits = materialize(_get_watermarked_hits(requests, policy))

    def build_ranking(prefix: str, ending_after: Column) -> DataFrame:
        spans = windows.spans(watermarked_hits, ["url"], ending_after)
        column_mapping = {"url": f"{prefix}_url", "cnt": f"{prefix}_cnt"}
        return windows.top_of_spans(spans, "url", top).withColumnsRenamed(
            column_mapping
        )

    first_ranking = build_ranking("first", col("watermark"))
    final_ranking = build_ranking(
        "final", shift_timestamp("watermark", -policy.lateness)
    )
    is_unchanged = (col("first_url") == col("final_url")) & (
        col("first_cnt") == col("final_cnt")
    )
    return first_ranking.join(final_ranking, ["window_end", "rn"], "right").filter(
        ~coalesce(is_unchanged, lit(False))
    )


def _get_watermarked_hits(requests: DataFrame, policy: PublicationPolicy) -> DataFrame:
    watermarked = with_arrival_watermark(requests.filter(has("ts")), policy.disorder)
    return hits(watermarked).select("seq", "url", "ts", "watermark")


def _build_count_deltas(
    watermarked_hits: DataFrame, policy: PublicationPolicy
) -> DataFrame:
    """Build +1/-1 delta pairs: one per window a hit corrects, one for its unpublished windows."""
    windows = policy.windows
    start = windows.first_after("ts")
    stop = windows.last_holding("ts") + 1

    def get_first_open_window(watermark: Column) -> Column:
        return least(greatest(start, windows.first_after(watermark)), stop)

    def make_delta(window: Column, change: int, seq: Column | None = None) -> Column:
        seq = lit(None).cast("bigint") if seq is None else seq
        return struct(
            window.alias("window"), seq.alias("seq"), lit(change).alias("change")
        )

    window_number = col("at")
    correction_deltas = array(
        make_delta(window_number, 1, col("seq")), make_delta(window_number + 1, -1)
    )
    on_time_deltas = array(make_delta(window_number, 1), make_delta(col("past"), -1))
    deltas = when(window_number < col("unpublished"), correction_deltas).otherwise(
        on_time_deltas
    )
    return (
        watermarked_hits.select(
            "url",
            "seq",
            get_first_open_window(shift_timestamp("watermark", -policy.lateness)).alias(
                "correctable"
            ),
            get_first_open_window(col("watermark")).alias("unpublished"),
            stop.alias("past"),
        )
        .withColumn("at", explode(sequence("correctable", "unpublished")))
        .select("url", inline(deltas))
        .groupBy("url", "window", "seq")
        .agg(F.sum("change").alias("change"))
    )
