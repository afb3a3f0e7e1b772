"""Watermark tracking for running batch operators on a stream, emitting each result once final.

Spark's keyed state sends all rows of a key to one task and cannot keep up with wide sliding
windows. Jobs affected by either limit instead save their pending rows as state between
micro-batches and run the same skew-tolerant operators as the backfills.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from tillstream.functions.time import HOUR, ZERO_DURATION, to_micros, period_number
from tillstream.operators.windows import SlidingWindows, clip, merge_spans
from tillstream.streaming.batch import MicroBatch

# Sentinels in epoch microseconds, beyond any real timestamp but safe from overflow.
MIN_EVENT_TIME = -(2**61)
MAX_EVENT_TIME = 2**61


@dataclass(frozen=True)
class WatermarkProgress:
    """The watermark before and after a batch, in epoch microseconds.

    All events strictly before the watermark are assumed to have arrived. Lateness is evaluated
    against the previous batch's watermark, so nothing in the first batch is ever late.
    """

    batch: MicroBatch
    previous: int
    current: int
    #: The maximum event time of each input before this batch.
    clocks: Sequence[int]

    @classmethod
    def of(
        cls, batch: MicroBatch, *inputs: DataFrame, disorder: timedelta
    ) -> WatermarkProgress:
        """Advance the watermark to the maximum ``ts`` of the slowest input minus ``disorder``."""
        previous, *previous_max_times = batch.recall(
            "event_time", [MIN_EVENT_TIME] * (1 + len(inputs))
        )
        current = MAX_EVENT_TIME
        max_times = previous_max_times
        if not batch.final:
            batch_max_times = [
                batch.once(_get_max_event_time, events) for events in inputs
            ]
            max_times = list(map(max, previous_max_times, batch_max_times))
            current = max(previous, min(max_times) - to_micros(disorder))
        batch.remember("event_time", [current, *max_times])
        return cls(batch, previous, current, previous_max_times)

    @property
    def is_backlog(self) -> bool:
        """Whether there is no previous watermark, so this batch may span any time range."""
        return self.previous == MIN_EVENT_TIME

    def previous_watermark(self) -> Column | None:
        """Return the previous watermark as a timestamp, or ``None`` if there is none."""
        return None if self.is_backlog else timestamp_micros(lit(self.previous))

    def has_passed(self, ts: Column | str, margin: timedelta = ZERO_DURATION) -> Column:
        """Check whether the current watermark is more than ``margin`` past ``ts``."""
        return unix_micros(ts) < self.current - to_micros(margin)

    def had_passed(self, ts: Column | str, margin: timedelta = ZERO_DURATION) -> Column:
        """Check whether the previous watermark was more than ``margin`` past ``ts``."""
        return unix_micros(ts) < self.previous - to_micros(margin)

    def just_passed(
        self, ts: Column | str, margin: timedelta = ZERO_DURATION
    ) -> Column:
        """Check whether :meth:`has_passed` first became true in this batch."""
        return self.has_passed(ts, margin) & ~self.had_passed(ts, margin)

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next batch, unless the input has ended."""
        if self.current != MAX_EVENT_TIME:
            self.batch.carry(name, df)

    def keep(self, table: str, df: DataFrame, period: str) -> None:
        """Append ``df`` for later batches to look up by ``period``, unless the input has ended."""
        if self.current == MAX_EVENT_TIME:
            self.batch.declare(table, df, period)
        else:
            self.batch.append(table, df, period)

    def note_late(self, events: DataFrame, windows: SlidingWindows) -> None:
        """Append events whose first window closed before this batch to the ``late`` table.

        This is for input without an arrival order. Feed lines are evaluated line by line instead.
        """
        if self.is_backlog:
            self.batch.declare("late", events)
        else:
            is_late = windows.first_after("ts") < self.closed_windows(windows).start
            self.batch.append("late", events.filter(is_late))

    def hold(self, table: str, events: DataFrame, retention: timedelta) -> None:
        """Buffer events no more than ``retention`` behind the watermark, partitioned by hour.

        Each event is written only once, however long an idle input stalls the watermark.
        """
        retained_df = events.filter(~self.has_passed("ts", retention))
        self.keep(
            table, retained_df.withColumn("hour", period_number("ts", HOUR)), "hour"
        )

    def held(self, table: str, start_micros: int, end_micros: int) -> DataFrame | None:
        """Return previously buffered events in a time range, or ``None`` in the first batch."""
        if (history_df := self.batch.history(table)) is None:
            return None
        buffered_df = history_df.filter(
            in_hour_partitions(start_micros, end_micros)
            & unix_micros("ts").between(start_micros, end_micros)
        )
        return buffered_df.drop("hour", "batch")

    def with_recent(
        self, table: str, events: DataFrame, retention: timedelta
    ) -> DataFrame:
        """Buffer ``events`` and union them with recent events from previous batches.

        Recent events range from ``retention`` before the previous watermark to the current one.
        """
        self.hold(table, events, retention)
        buffered_df = self.held(
            table, self.previous - to_micros(retention), self.current
        )
        return events if buffered_df is None else events.unionByName(buffered_df)

    def in_order(self, table: str, events: DataFrame) -> DataFrame:
        """Buffer events until the watermark passes them, so batches are in event-time order."""
        return self.with_recent(table, events, ZERO_DURATION).filter(
            self.has_passed("ts")
        )

    def closed_windows(
        self, windows: SlidingWindows, delay: timedelta = ZERO_DURATION
    ) -> range:
        """Return the indices of the windows whose end plus ``delay`` was reached in this batch."""
        slide_micros = to_micros(windows.slide)
        previous_index, current_index = (
            (watermark - to_micros(delay)) // slide_micros
            for watermark in (self.previous, self.current)
        )
        return range(previous_index + 1, current_index + 1)

    def close(
        self,
        windows: SlidingWindows,
        events: DataFrame,
        keys: Sequence[str],
        ending_after: Column | None = None,
    ) -> DataFrame:
        """Count ``events`` in their open windows and return the newly closed window ranges."""
        spans = windows.spans(events, keys, ending_after)
        previous_spans = self.batch.carried("open_spans")
        if previous_spans is not None:
            spans = self.batch.cache(
                merge_spans(spans.unionByName(previous_spans), keys)
            )
        closed_range = self.closed_windows(windows)
        self.carry("open_spans", clip(spans, closed_range.stop, MAX_EVENT_TIME))
        closed_spans = clip(spans, closed_range.start, closed_range.stop - 1)
        return windows.stretches(closed_spans, keys, spread=self.is_backlog)


def in_hour_partitions(start_micros: int, end_micros: int) -> Column:
    """Build a predicate that selects the ``hour`` partitions overlapping a time range."""
    return col("hour").between(
        start_micros // to_micros(HOUR), end_micros // to_micros(HOUR)
    )


def _get_max_event_time(events: DataFrame) -> int:
    return events.agg(coalesce(F.max(unix_micros("ts")), lit(MIN_EVENT_TIME))).first()[
        0
    ]
