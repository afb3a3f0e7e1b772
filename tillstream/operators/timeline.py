"""Skew-tolerant analytic window functions.

``Window.partitionBy(key)`` sorts each key in a single task, so one hot key, such as a bot or an
account under attack, stalls the stage. A :class:`Timeline` splits hot keys into contiguous slices,
evaluates the window within each slice, and merges in a one-row summary of every other slice. The
data is still shuffled only once, and the summaries are bounded by the number of slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from tillstream.plans.skew import KeySlices

EVENT_ORDER = ("ts", "seq")


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding rows, the following rows or all rows of a key.

    ``merge`` combines the aggregate within a slice with the same frame's aggregate across slices.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: Literal["before", "after", "all"]

    def over(self, value: Column, window: WindowSpec, order: Sequence[str]) -> Column:
        """Return the aggregate of ``value`` as a standard window function."""
        if self.frame == "all":
            return self.aggregate(value).over(window)
        # Reverse the sort order to look ahead, because shrinking frames take quadratic time.
        direction = asc if self.frame == "before" else desc
        ordered_window = window.orderBy(*map(direction, order))
        return self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over preceding rows, or 0 if there are none."""
    return WindowAggregate(value, F.sum, _add, "before")


def sum_overall(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over all rows of the key."""
    return WindowAggregate(value, F.sum, _prefer_carry, "all")


def count_before(condition: Column | None = None) -> WindowAggregate:
    """Return the number of preceding rows, optionally only those that meet ``condition``."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum non-null ``value`` over preceding rows."""
    return WindowAggregate(value, F.max, greatest, "before")


def min_after(value: Column) -> WindowAggregate:
    """Return the minimum non-null ``value`` over following rows."""
    return WindowAggregate(value, F.min, least, "after")


def max_overall(value: Column) -> WindowAggregate:
    """Return the maximum non-null ``value`` over all rows of the key."""
    return WindowAggregate(value, F.max, _prefer_carry, "all")


def _add(local: Column, carry: Column) -> Column:
    return coalesce(local, lit(0)) + coalesce(carry, lit(0))


def _prefer_carry(local: Column, carry: Column) -> Column:
    return coalesce(carry, local)


class Timeline:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be a total order.

    Without keys, the window spans the whole table. ``df`` is read several times, so materialize it
    first if it is expensive to compute. Pass ``slices`` to reuse one sample for several timelines
    with the same keys and order.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        slices: KeySlices | None = None,
    ):
        slices = slices or KeySlices(df, keys, order)
        self._is_split = slices.most_slices > 1
        self._order = list(order)
        self._slice_keys = list(keys)
        if self._is_split or not keys:
            df = slices.with_slice(df, "_slice")
            self._slice_keys.append("_slice")
            self._busy_rows = df.filter(slices.is_busy())
        self._rows = df
        self._within_slice = Window.partitionBy(*self._slice_keys)
        # This window runs over one row per slice. The last partition expression is always true
        # and suppresses Spark's warning about an unpartitioned window when there are no keys.
        self._across_slices = Window.partitionBy(*keys, col("_slice") >= 0)

    def scan(self, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column for each named window aggregate."""
        local = {
            name: agg.over(agg.value, self._within_slice, self._order)
            for name, agg in aggregates.items()
        }
        df = self._rows.withColumns(local)
        carries = dict.fromkeys(aggregates, lit(None))
        if self._is_split:
            slice_aggs = [
                agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
            ]
            summaries_df = self._busy_rows.groupBy(*self._slice_keys).agg(*slice_aggs)
            cross_slice_aggs = [
                agg.over(col(name), self._across_slices, ["_slice"]).alias(name)
                for name, agg in aggregates.items()
            ]
            df = self._with_carry(df, summaries_df, struct(*cross_slice_aggs))
            carries = {name: col("_carry")[name] for name in aggregates}
        merged_cols = {
            name: agg.merge(col(name), carries[name])
            for name, agg in aggregates.items()
        }
        return df.withColumns(merged_cols).drop("_slice", "_carry")

    def lag(self, columns: Sequence[str], depth: int = 1) -> DataFrame:
        """Add structs ``lag_1`` to ``lag_<depth>`` holding the ``columns`` of the preceding rows.

        A struct is null if the key has no row at that offset.
        """
        value = struct(*columns)
        ordered_window = self._within_slice.orderBy(*self._order)
        lag_names = {offset: f"lag_{offset}" for offset in range(1, depth + 1)}
        local = {
            name: F.lag(value, offset).over(ordered_window)
            for offset, name in lag_names.items()
        }
        if not self._is_split:
            return self._rows.withColumns(local).drop("_slice")
        df = self._rows.withColumns(
            {**local, "_row": row_number().over(ordered_window)}
        )
        preceding_slices = self._across_slices.orderBy("_slice").rowsBetween(-depth, -1)
        preceding_rows = flatten(collect_list("_tail").over(preceding_slices))
        latest_first = sort_array(preceding_rows, asc=False)["_value"]
        df = self._with_carry(df, self._tails(value, depth), latest_first)
        merged_cols = {
            name: coalesce(name, get("_carry", offset - col("_row")))
            for offset, name in lag_names.items()
        }
        return df.withColumns(merged_cols).drop("_slice", "_carry", "_row")

    def _tails(self, value: Column, depth: int) -> DataFrame:
        """Collect the last ``depth`` rows of each slice of a hot key."""
        descending_window = self._within_slice.orderBy(*map(desc, self._order))
        return (
            self._busy_rows.withColumn(
                "_from_end", row_number().over(descending_window)
            )
            .filter(col("_from_end") <= depth)
            .groupBy(*self._slice_keys)
            .agg(
                collect_list(struct(*self._order, value.alias("_value"))).alias("_tail")
            )
        )

    def _with_carry(
        self, df: DataFrame, summaries_df: DataFrame, carry: Column
    ) -> DataFrame:
        # Joining on a struct is null-safe, because null struct fields compare as equal.
        slice_id = struct(*self._slice_keys).alias("_slice_id")
        # Safe to broadcast: one row per hot-key slice, and ``MAX_SLICES`` bounds the split points.
        carries_df = broadcast(summaries_df.select(slice_id, carry.alias("_carry")))
        return (
            df.select("*", slice_id)
            .join(carries_df, "_slice_id", "left")
            .drop("_slice_id")
        )
