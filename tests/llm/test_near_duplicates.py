"""Test near-duplicate clustering against brute force, and HyperMinHash sketch accuracy."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    split_words,
)
from tillstream.llm import hyperminhash, near_duplicates
from tillstream.llm.arrays import flatten_matrix, mix64
from tillstream.llm.near_duplicates import (
    DOCUMENT_WEIGHT,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillstream.llm.similar_sets import SimilarityConfig


def brute_force_clusters(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    tokenized = [split_words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return [
        (n, len(shingle_sets[n]), label, label == n)
        for n, label in enumerate(cluster_ids)
    ]


def sketches(start: int, size: int, trials: int = 300) -> np.ndarray:
    elements = start + np.arange(size) + 10**7 * np.arange(trials)[:, None]
    return hyperminhash.sketch(*flatten_matrix(mix64(elements)))


def test_clusters_match_brute_force_when_hot_buckets_span_many_blocks(spark):
    rng = random.Random(5)
    base = generate_text("crowd", 150)
    passage = generate_text("common", 100)
    variants = [
        replace_words(base, *rng.sample(range(150), n % 5), mark=n % 3)
        for n in range(250)
    ]
    chain = [
        replace_words(generate_text("chain", 200), *range(0, 10 * step, 10))
        for step in range(20)
    ]
    overlapping = [f"{passage} {generate_text(n, 5 + n)}" for n in range(40)]
    # 17 of 20 shingles exactly meets the 85% threshold; 16 of 19 falls just below it.
    borderline = [
        generate_text("in", 24),
        generate_text("in", 21),
        generate_text("out", 23),
        generate_text("out", 20),
    ]
    cased_and_long = [
        "One Two",
        "one\ttwo",
        "É",
        "é",
        generate_text("long", 200_000),
        generate_text("long", 190_000),
    ]
    texts = (
        variants
        + chain
        + overlapping
        + borderline
        + cased_and_long
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(85), block_weight=12 * DOCUMENT_WEIGHT
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, 85)


@pytest.mark.parametrize(("own_words", "classes"), [(2, 1), (20, 600), (40, 600)])
def test_work_is_linear_for_many_near_duplicates_or_a_shared_passage(
    spark, monkeypatch, own_words, classes
):
    row_counts = []
    find_links = near_duplicates._links_in_tiles

    def find_links_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return find_links(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", find_links_spy)
    docs = documents(
        spark,
        [
            f"{generate_text('common')} {n} {generate_text(n, own_words)}"
            for n in range(600)
        ],
    )
    clusters_df = near_duplicate_classes(docs, block_weight=8 * DOCUMENT_WEIGHT)
    assert clusters_df.filter("kept").count() == classes
    assert sum(row_counts) <= 4 * 600


def test_keeps_null_ids_and_deduplicates_by_id_with_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, "c"),
        (4, None),
    ]
    conflicting_cols = dict.fromkeys(["kept", "row", "place", "component_id"], lit(0))
    docs = frame(spark, "doc_id bigint, text string", rows).withColumns(
        conflicting_cols
    )
    expected = [(None, "a"), (None, "a"), (1, "a"), (2, "b"), (4, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, 0, 0, 0, 0) for row in expected
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [9, 90, 900, 9_000])
def test_sets_at_threshold_share_a_band_and_jaccard_estimate_is_unbiased(size):
    left = sketches(0, size)
    right = sketches(size // 9, size)
    width = hyperminhash.choose_band_width(0.8, 1e-6)
    sizes = np.array([size])
    band_matches = hyperminhash.compute_band_keys(
        left, width
    ) == hyperminhash.compute_band_keys(right, width)
    pairs = zip(left, right[:, None])
    estimates = [hyperminhash.estimate_jaccard(a, size, b, sizes) for a, b in pairs]
    assert band_matches.any(axis=1).all()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.min(estimates) > hyperminhash.min_estimate_threshold(0.8)


def test_disjoint_sets_collide_at_expected_rate_and_share_no_band():
    left = sketches(0, 3_000)
    right = sketches(10**6, 1_000)
    collisions = ((left[:, None] == right) & (right != 0)).sum(axis=2).mean()
    expected = hyperminhash.expected_collisions(3_000, np.array([1_000]))[0]
    assert collisions == pytest.approx(expected, rel=0.1)
    small_set_keys = hyperminhash.compute_band_keys(sketches(0, 2), 6)
    assert len(np.unique(small_set_keys)) == small_set_keys.size
