"""Skew-tolerant lookup, as-of and interval joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.time import (
    ZERO_DURATION,
    SECOND,
    period_number,
    shift_timestamp,
)
from tillstream.operators.timeline import Timeline, max_before, max_overall, min_after
from tillstream.plans.skew import KeySlices


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    slices: KeySlices | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, spreading hot keys across tasks.

    Rows of a hot key are salted with a content hash, which is deterministic across task retries,
    and the key's lookup rows are replicated for each salt. Spark can still broadcast a small
    ``lookup_df``. Pass ``slices`` to reuse one sample of ``df`` for several joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    slices = slices or KeySlices(df, keys)
    if slices.most_slices == 1:
        return df.join(lookup_df, list(keys), how)
    num_salts = slices.salt_count()
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_inner_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting the more skewed side.

    Falls back to a plain join if either side is streaming, because streams cannot be sampled.
    """
    if left_df.isStreaming or right_df.isStreaming:
        return left_df.join(right_df, list(keys))
    left_slices = KeySlices(left_df, keys)
    right_slices = KeySlices(right_df, keys)
    if left_slices.most_slices >= right_slices.most_slices:
        return salted_lookup_join(left_df, right_df, keys, slices=left_slices)
    output_cols = dict.fromkeys([*keys, *left_df.columns, *right_df.columns])
    return salted_lookup_join(right_df, left_df, keys, slices=right_slices).select(
        *output_cols
    )


@dataclass(frozen=True)
class TimeRange:
    """The inclusive interval ``[ts - before, ts + after]`` around an event time ``ts``."""

    before: timedelta = ZERO_DURATION
    after: timedelta = ZERO_DURATION

    def __post_init__(self) -> None:
        if min(self.before, self.after) < ZERO_DURATION:
            raise ValueError(f"a time range cannot have a negative side, got {self}")

    @property
    def length(self) -> timedelta:
        """The total duration of the range."""
        return self.before + self.after

    def mirrored(self) -> TimeRange:
        """Return the equivalent range for the other side of the join by swapping the bounds."""
        return TimeRange(self.after, self.before)

    def holds(self, ts: Column | str, other_ts: Column) -> Column:
        """Return whether ``other_ts`` falls within the range around ``ts``."""
        return other_ts.between(
            shift_timestamp(ts, -self.before), shift_timestamp(ts, self.after)
        )

    def bucket(self, ts: Column | str) -> Column:
        """Return a time bucket to use as an extra join key, so only nearby rows are compared.

        Buckets are several times wider than the range, so most ranges overlap only one.
        """
        return period_number(ts, max(4 * self.length, SECOND))

    def buckets_around(self, ts: Column | str) -> Column:
        """Return the one or two buckets that overlap the range around ``ts``."""
        return sequence(
            self.bucket(shift_timestamp(ts, -self.before)),
            self.bucket(shift_timestamp(ts, self.after)),
        )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_range: TimeRange,
    *,
    take: str,
) -> DataFrame:
    """Match each left row to the ``"first"`` or ``"last"`` right row in range of its ``ts``.

    ``right_df`` is ordered by ``ts``, then ``seq``. Adds two columns: ``match``, a struct of the
    matched row's columns or null, and ``key_known``, whether the key exists in ``right_df`` at all.
    Null keys match each other. The inputs are unioned into one timeline, which avoids generating
    candidate pairs.
    """
    if take not in ("first", "last"):
        raise ValueError(f"take must be 'first' or 'last', got {take!r}")
    # Sort each left row just outside one bound of its range, then scan toward the other bound.
    offset, side, nearest_agg = (
        (-time_range.before, -1, min_after)
        if take == "first"
        else (time_range.after, 1, max_before)
    )
    payload_cols = [
        name for name in right_df.columns if name not in (*keys, "ts", "seq")
    ]
    probe_df = left_df.withColumns(
        {
            "_at": shift_timestamp("ts", offset),
            "_side": lit(side),
            "_tie": xxhash64(*left_df.columns),
        }
    )
    candidates_df = right_df.select(
        *keys,
        col("ts").alias("_at"),
        lit(0).alias("_side"),
        col("seq").alias("_tie"),
        when(isnotnull("ts"), struct("ts", "seq", *payload_cols)).alias("_offer"),
    )
    union_df = probe_df.unionByName(candidates_df, allowMissingColumns=True)
    scanned_df = Timeline(union_df, keys, ["_at", "_side", "_tie"]).scan(
        match=nearest_agg(col("_offer")), key_known=max_overall(col("_side") == 0)
    )
    match_in_range = when(time_range.holds("ts", col("match.ts")), col("match"))
    return scanned_df.filter(col("_side") != 0).select(
        *left_df.columns, match_in_range.alias("match"), "key_known"
    )
