"""Sliding-window sums whose cost does not grow with the number of windows per event.

Spark's ``window(ts, size, slide)`` copies each event into all its windows before aggregating:
17,280 copies for a one-day window with a five-second slide. This module numbers the windows and
operates on ranges of window numbers instead:

* a *span* is a partial count that applies to every window from ``first_window`` to ``last_window``;
* a *disjoint range* (or *stretch*) has the same columns, but holds each window's complete total.

Events are aggregated into spans, a running sum converts overlapping spans into disjoint ranges, and
the ranges are exploded into individual windows only after the last shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from tillstream.functions.time import (
    ZERO_DURATION,
    floor_div,
    to_micros,
    period_number,
    shift_timestamp,
)
from tillstream.operators.ranking import top_n
from tillstream.plans.skew import get_shuffle_partitions

RANGE_COLUMNS = ("first_window", "last_window")
MIN_SECTION_WINDOWS = 512
TILE_RATIO = 15


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of length ``size`` that end at every multiple of ``slide``.

    Window number n ends n slides after the epoch.
    """

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not ZERO_DURATION < self.slide <= self.size:
            raise ValueError(f"slide must be positive and at most the size, got {self}")

    @property
    def per_event(self) -> int:
        """The maximum number of windows that can contain a single event."""
        return math.ceil(self.size / self.slide)

    def first_after(self, ts: Column | str) -> Column:
        """Return the number of the first window that ends after ``ts``, the first to contain it."""
        return period_number(ts, self.slide) + 1

    def last_holding(self, ts: Column | str) -> Column:
        """Return the number of the last window that contains ``ts``."""
        return period_number(shift_timestamp(ts, self.size), self.slide)

    def end_of(self, window_number: Column) -> Column:
        """Return the end timestamp of the given window."""
        return timestamp_micros(window_number * to_micros(self.slide))

    def spans(
        self,
        events: DataFrame,
        keys: Sequence[str],
        ending_after: Column | None = None,
        **measures: Column,
    ) -> DataFrame:
        """Aggregate events by key and window range; by default, count them as ``cnt``.

        ``measures`` must be additive. If ``ending_after`` is set, an event only contributes to
        windows that end after that time.
        """
        first_window = self.first_after(
            "ts" if ending_after is None else greatest("ts", ending_after)
        )
        measures = measures or {"cnt": F.count("*")}
        return (
            events.withColumns(
                {"first_window": first_window, "last_window": self.last_holding("ts")}
            )
            .filter(col("first_window") <= col("last_window"))
            .groupBy(*keys, *RANGE_COLUMNS)
            .agg(*[measure.alias(name) for name, measure in measures.items()])
        )

    def stretches(
        self, spans: DataFrame, keys: Sequence[str], spread: bool = True
    ) -> DataFrame:
        """Sum overlapping spans into disjoint ranges, dropping ranges whose measures are all zero.

        Every column except the keys and range bounds is summed. The running sum is partitioned by
        timeline section, which bounds the number of rows sorted even for a hot key.

        Ranges are tiny compared with their exploded output, so by default ``spread`` repartitions
        them across all shuffle partitions, which adaptive query execution would otherwise coalesce.
        """
        measures = [
            name for name in spans.columns if name not in (*keys, *RANGE_COLUMNS)
        ]
        deltas = self._steps(spans, keys, measures)
        if spread:
            deltas = deltas.repartition(
                get_shuffle_partitions(spans.sparkSession), *keys, "_section"
            )
        window_spec = Window.partitionBy(*keys, "_section").orderBy("first_window")
        cumulative_spec = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_section_start = (col("_section") + 1) * self._section_windows
        next_range_start = coalesce(
            lead("first_window").over(window_spec), next_section_start
        )
        totals = deltas.select(
            *keys,
            "first_window",
            (next_range_start - 1).alias("last_window"),
            *[F.sum(name).over(cumulative_spec).alias(name) for name in measures],
        )
        has_nonzero_measure = greatest(
            lit(False), *[col(name) != 0 for name in measures]
        )
        return totals.filter(
            has_nonzero_measure & (col("first_window") <= col("last_window"))
        )

    def expand(self, ranges: DataFrame) -> DataFrame:
        """Explode each range into one row per window, replacing its bounds with ``window_end``."""
        other_cols = [name for name in ranges.columns if name not in RANGE_COLUMNS]
        exploded = ranges.select(
            explode(sequence(*RANGE_COLUMNS)).alias("_window"), *other_cols
        )
        return exploded.select(
            self.end_of(col("_window")).alias("window_end"), *other_cols
        )

    def counts(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``(window_end, *keys, cnt)`` for every window and key with at least one event."""
        return self.expand(self.stretches(self.spans(events, keys), keys))

    def top(
        self,
        ranges: DataFrame,
        key: str,
        n: int,
        by: str = "cnt",
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Return the top ``n`` keys per window, or per window and ``within`` group.

        A row outranked by ``n`` others with identical bounds cannot be in any window's top ``n``.
        Splitting the remaining candidates at progressively finer tile boundaries aligns more
        ranges, so the long tail of infrequent keys is pruned before the ranges are exploded.
        """
        candidates = top_n(ranges, [*within, *RANGE_COLUMNS], key, n, by).drop("rn")
        tile_size = self.per_event // TILE_RATIO
        while tile_size > 1:
            candidates = top_n(
                _split_at_tile_boundaries(candidates, tile_size),
                [*within, *RANGE_COLUMNS],
                key,
                n,
                by,
            ).drop("rn")
            tile_size //= TILE_RATIO
        ranked = top_n(self.expand(candidates), ["window_end", *within], key, n, by)
        leading_cols = ["window_end", *within, "rn", key]
        return ranked.select(
            *leading_cols,
            *[name for name in ranked.columns if name not in leading_cols],
        )

    def top_of_spans(
        self, spans: DataFrame, key: str, n: int, within: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``n`` keys with the largest positive ``cnt`` per window, given spans."""
        ranges = self.stretches(spans, [*within, key]).filter(col("cnt") > 0)
        return self.top(ranges, key, n, within=within)

    def longest_stretches(self, ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge adjacent ranges with the same ``cnt`` into maximal ranges."""
        section = self._section(col("first_window"))
        merged_by_section = _merge_adjacent_ranges(ranges, [*keys, section])
        # At most two ranges per section touch its boundaries; only those can merge across sections.
        is_interior = self._section(col("first_window") - 1) == self._section(
            col("last_window") + 1
        )
        return _merge_adjacent_ranges(
            merged_by_section, [*keys, when(is_interior, section)]
        )

    @property
    def _section_windows(self) -> int:
        return max(MIN_SECTION_WINDOWS, self.per_event)

    def _section(self, window_number: Column) -> Column:
        return floor_div(window_number, self._section_windows)

    def _steps(
        self, spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Convert each span to signed deltas for the running sum.

        A span adds its measures at its start, adds them again at the section boundary if it
        crosses one, and subtracts them after its last window.
        """
        start = col("first_window")
        stop = col("last_window") + 1
        boundary = self._section(stop) * self._section_windows
        deltas = [(start, 1), (when(boundary > start, boundary), 1), (stop, -1)]
        delta_structs = [
            struct(position.alias("_at"), lit(sign).alias("_sign"))
            for position, sign in deltas
        ]
        return (
            spans.select(*keys, *measures, inline(array(*delta_structs)))
            .filter(isnotnull("_at"))
            .select(
                *keys,
                self._section(col("_at")).alias("_section"),
                col("_at").alias("first_window"),
                *[(col(name) * col("_sign")).alias(name) for name in measures],
            )
        )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group spans by key and window range, summing every other column."""
    measures = [name for name in spans.columns if name not in (*keys, *RANGE_COLUMNS)]
    return spans.groupBy(*keys, *RANGE_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def clip(
    spans: DataFrame, first_window: int | Column, last_window: int | Column
) -> DataFrame:
    """Clip spans or disjoint ranges to inclusive window bounds, dropping any that fall outside."""
    clipped_bounds = {
        "first_window": greatest("first_window", lit(first_window)),
        "last_window": least("last_window", lit(last_window)),
    }
    return spans.withColumns(clipped_bounds).filter(
        col("first_window") <= col("last_window")
    )


def _split_at_tile_boundaries(ranges: DataFrame, tile_size: int) -> DataFrame:
    """Split ranges at every multiple of ``tile_size`` windows."""
    tile_ids = sequence(*[floor_div(col(name), tile_size) for name in RANGE_COLUMNS])
    tile_start = col("_tile") * tile_size
    tiled = ranges.withColumn("_tile", explode(tile_ids))
    return clip(tiled, tile_start, tile_start + tile_size - 1).drop("_tile")


def _merge_adjacent_ranges(
    ranges: DataFrame, partition_cols: Sequence[Column | str]
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_cols).orderBy("first_window")
    first = col("first_window")
    last = col("last_window")
    count = col("cnt")
    merges_with_previous = (lag(last).over(window_spec) == first - 1) & (
        lag(count).over(window_spec) == count
    )
    merges_with_next = (lead(first).over(window_spec) == last + 1) & (
        lead(count).over(window_spec) == count
    )
    flagged = ranges.withColumns(
        {
            "_start": when(~coalesce(merges_with_previous, lit(False)), first),
            "_goes_on": merges_with_next,
        }
    )
    return (
        flagged.withColumn("first_window", F.max("_start").over(window_spec))
        .filter(~coalesce("_goes_on", lit(False)))
        .drop("_start", "_goes_on")
    )
