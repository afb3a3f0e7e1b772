"""Check the vectorized array helpers against loop-based reference implementations."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import split_words
from tillstream.llm.arrays import find_covered_intervals
from tillstream.llm.batches import sanitize_text, with_computed_columns
from tillstream.llm.sampling import bounded_sample
from tillstream.llm.text import Words, count_character_classes

TEXTS_STRATEGY = st.lists(st.text("ab é\n\x00\t🙂", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, shingle_size):
    hashes, offsets = Words.of(pa.array(["skipped", *texts])[1:]).shingles(shingle_size)
    shingles_per_text = [
        list(zip(*(words[i:] for i in range(shingle_size))))
        for words in map(split_words, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingles_per_text))
    all_shingles = [shingle for shingles in shingles_per_text for shingle in shingles]
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_character_class_counts_sum_to_text_length(texts):
    counts = count_character_classes(pa.array(texts, pa.string()))
    assert sum(counts.values()).tolist() == list(map(len, texts))


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 9)] * 3), max_size=30), st.integers(1, 3))
def test_finds_intervals_with_minimum_coverage_depth(intervals, min_depth):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    groups, ends, expected = groups % 2, starts + lengths, []
    for group in range(2):
        depths = [
            ((groups == group) & (starts <= pos) & (pos < ends)).sum()
            for pos in range(20)
        ]
        segments = groupby(range(20), lambda pos: depths[pos] >= min_depth)
        covered_runs = [list(run) for is_covered, run in segments if is_covered]
        expected += [(group, run[0], run[-1] + 1) for run in covered_runs]
    assert (
        list(zip(*find_covered_intervals(groups, starts, ends, min_depth))) == expected
    )


def test_computed_columns_stay_aligned_with_small_chunks_and_invalid_utf8(spark):
    # The trailing bytes are deliberately invalid UTF-8.
    rows = [(n, b"x " * n + b"\xff\xc3", "kept") for n in range(50)]
    df = frame(spark, "n bigint, raw binary, computed string", rows)
    text_col = sanitize_text(col("raw").cast("string"))
    counts_df = with_computed_columns(
        df, text_col, lambda chunk: {"raw": Words.of(chunk).counts}, "raw bigint", 30
    )
    assert collect_sorted_rows(counts_df) == [(n, n + 1, "kept") for n in range(50)]


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    df = spark.range(3_000).select((col("id") % 2).alias("kind"), least("id", lit(500)))
    df = df.toDF("kind", "draw")
    samples = [
        collect_sorted_rows(bounded_sample(df.repartition(n), "draw", 20, ["kind"]))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert len(set(samples[0])) == len(samples[0]) == 40
