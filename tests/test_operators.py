"""Test generic operators on skewed data against native Spark and brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number, when, window

from tests.building import frame, in_order, collect_sorted_rows
from tillstream.functions.time import DAY, SECOND
from tillstream.operators.joins import (
    TimeRange,
    as_of_join,
    salted_inner_join,
    salted_lookup_join,
)
from tillstream.operators.ranking import diff_rows, leaderboards, top_n
from tillstream.operators.timeline import (
    Timeline,
    count_before,
    max_before,
    min_after,
    sum_overall,
)
from tillstream.operators.windows import SlidingWindows
from tillstream.plans.skew import KeySlices

SCHEMA = "seq bigint, key string, ts timestamp, value bigint"


def make_skewed_rows(num_rows: int, seed: int = 0, seconds: int = 300) -> list[tuple]:
    """Generate rows where a third share one hot key and timestamp. Null is also a hot key."""
    rng = random.Random(seed)
    rows = []
    for seq in range(num_rows):
        key = rng.choice(["busy", None, *"abcd"])
        ts = rng.randrange(-seconds, seconds) / 2
        value = rng.choice([None, rng.randrange(1_000)])
        rows.append((seq, "busy", 0, value) if seq % 3 == 0 else (seq, key, ts, value))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return frame(spark, SCHEMA, make_skewed_rows(900))


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(300_000).select(key.alias("key"), lit(0).alias("ts"), "id")
    sliced = KeySlices(df, ["key"], ["ts", "id"]).with_slice(df, "slice")
    assert (
        sliced.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 20_000
    )


def test_slice_assignment_scales_to_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    df = session.range(500_000)
    slice_ids = (
        KeySlices(df, [], ["id"]).with_slice(df, "slice").toArrow()["slice"].to_pylist()
    )
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) > 19_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_native_window_functions(skewed, keys):
    value = col("value")
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("ts", "seq")
    scanned = Timeline(skewed, keys).scan(
        a=count_before(), b=max_before(value), c=min_after(value), d=sum_overall(value)
    )
    native_columns = {
        "a": row_number().over(ordered_window) - 1,
        "b": F.max(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "c": F.min(value).over(
            ordered_window.rowsBetween(1, Window.unboundedFollowing)
        ),
        "d": F.sum(value).over(partition_window),
    }
    assert collect_sorted_rows(scanned) == collect_sorted_rows(
        skewed.withColumns(native_columns)
    )


@pytest.mark.parametrize("depth", [1, 40])
def test_lag_crosses_slice_boundaries(skewed, depth):
    lagged = Timeline(skewed, ["key"]).lag(["seq"], depth)
    native_lag = lag("seq", depth).over(Window.partitionBy("key").orderBy("ts", "seq"))
    actual = lagged.select("seq", col(f"lag_{depth}.seq").alias("earlier"))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        skewed.select("seq", native_lag.alias("earlier"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, how):
    df = frame(
        spark, "seq bigint, key bigint", [(seq, max(seq % 9, 5)) for seq in range(400)]
    )
    lookup = frame(
        spark, "key int, label string", [(5, "x"), (5, "y"), (6, "z"), (None, "n")]
    )
    assert collect_sorted_rows(
        salted_lookup_join(df, lookup, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


def test_salted_inner_join_matches_native_join_with_skew_on_either_side(spark, skewed):
    small_df = frame(
        spark, "label string, key string", [("x", "busy"), ("y", "busy"), ("z", None)]
    )
    for left, right in [(skewed, small_df), (small_df, skewed)]:
        assert collect_sorted_rows(
            salted_inner_join(left, right, ["key"])
        ) == collect_sorted_rows(left.join(right, "key"))


@pytest.mark.parametrize(("take", "choose"), [("first", min), ("last", max)])
def test_as_of_join_matches_brute_force(spark, take, choose):
    left, right = make_skewed_rows(300, seed=1), make_skewed_rows(200, seed=2)
    left += [
        (300, "unknown", 0, None),
        (301, "busy", None, None),
        (302, "untimed", 0, None),
    ]
    right += [(200, "untimed", None, None)]
    expected = []
    for seq, key, ts, _ in left:
        same_key = [
            (right_ts, right_seq)
            for right_seq, right_key, right_ts, _ in right
            if right_key == key
        ]
        in_range = [
            row
            for row in same_key
            if None not in (ts, row[0]) and -3 <= row[0] - ts <= 5
        ]
        expected.append(
            (seq, choose(in_range)[1] if in_range else None, bool(same_key))
        )

    join_inputs = frame(spark, SCHEMA, left), frame(spark, SCHEMA, right)
    joined = as_of_join(
        *join_inputs, ["key"], TimeRange(3 * SECOND, 5 * SECOND), take=take
    )
    assert (
        collect_sorted_rows(
            joined.select("seq", col("match.seq").alias("found"), "key_known")
        )
        == expected
    )


@pytest.mark.parametrize(("size", "slide"), [(5, 5), (60, 5), (10, 3), (700, 1)])
def test_sliding_counts_and_rankings_match_brute_force(spark, size, slide):
    rows = make_skewed_rows(200, seconds=3_000)
    expected = Counter(
        (end, key)
        for _, key, ts, _ in rows
        for end in range(int(ts // slide + 1) * slide, int(ts // 1) + size + 1, slide)
    )
    windows = SlidingWindows(size * SECOND, slide * SECOND)
    events = frame(spark, SCHEMA, rows)
    counts = windows.counts(events, ["key"])
    assert collect_sorted_rows(counts) == in_order(
        (*group_key, count) for group_key, count in expected.items()
    )

    pruned = windows.top_of_spans(windows.spans(events, ["key"]), "key", 2)
    assert collect_sorted_rows(pruned) == collect_sorted_rows(
        top_n(counts, ["window_end"], "key", 2), *pruned.columns
    )


def test_sliding_counts_match_native_time_windows(skewed):
    native = skewed.groupBy(window("ts", "60 seconds", "5 seconds"), "key").count()
    counts = SlidingWindows(60 * SECOND, 5 * SECOND).counts(skewed, ["key"])
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        native, "window.end", "key", "count"
    )


def test_consecutive_equal_counts_merge_into_one_run_across_days(spark):
    windows = SlidingWindows(DAY, 5 * SECOND)
    daily_events = frame(
        spark, "key string, ts timestamp", [("a", 7 + day * 86_400) for day in range(5)]
    )
    runs = windows.stretches(windows.spans(daily_events, ["key"]), ["key"])
    assert collect_sorted_rows(windows.longest_stretches(runs, ["key"])) == [
        ("a", 2, 5 * 17_280 + 1, 1)
    ]


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(SECOND, 2 * SECOND)


def test_leaderboard_text_uses_the_given_labels(spark):
    schema = "window_end timestamp, rn bigint, url string, cnt bigint"
    ranking = frame(spark, schema, [(300, 2, "/%d", 4), (300, 1, "/a", 9)])
    heading = "Ende: 1970-01-01 00:05:00.0\n"
    separator = "=" * 46
    entries = "NO1: \tSeite = /a\t100% = 9\nNO2: \tSeite = /%d\t100% = 4\n"
    reports = leaderboards(ranking, "url", "Seite", "100%", "Ende")
    assert collect_sorted_rows(reports) == [
        (300, f"{heading}{entries}\n{separator}\n\n")
    ]


def test_diff_rows_excludes_unchanged_rows(spark):
    before = frame(spark, "key string", [("a",), (None,)])
    after = frame(spark, "key string", [(None,), ("b",)])
    assert collect_sorted_rows(diff_rows(before, after)) == [("a", False), ("b", True)]
