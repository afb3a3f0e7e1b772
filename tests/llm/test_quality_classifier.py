"""Check boosted trees against a reference traversal, and quality scores on unseen documents."""

from __future__ import annotations

import numpy as np
import pytest

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tillstream.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from tillstream.llm.quality_classifier import fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"
# The first formatter produces clean text; the others produce synthetic low-quality text.
TEXT_FORMATTERS = (
    " ".join,
    " | ".join,
    "$$$ ".join,
    lambda tokens: " ".join(tokens[:3] * 40),
)


def styled(number: int) -> str:
    return TEXT_FORMATTERS[number % len(TEXT_FORMATTERS)](
        words(number, 30 + number % 97)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        (doc_id, int(doc_id % len(TEXT_FORMATTERS) == 0)) for doc_id in range(400)
    ]
    invalid_labels = [(None, 1), (0, None), (4, 7), (10**9, 0)]
    docs_df = documents(spark, map(styled, range(400)))
    labels_df = frame(spark, LABELS_SCHEMA, labels + labels[:9] + invalid_labels)
    return fit_quality_model(
        docs_df.union(docs_df.limit(5)), labels_df, max_examples=300
    )


def reference_predict(model: BoostedTrees, row: np.ndarray) -> float:
    logit = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        logit += leaves[node - len(features)]
    return 1 / (1 + np.exp(-logit))


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(1).normal(size=(4_000, 5))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = fit_trees(features[:3_000], labels[:3_000], BoostingParams(feature_share=1))
    predicted = model.probabilities(features[3_000:])
    assert ((predicted > 0.5) == labels[3_000:]).mean() > 0.95
    np.testing.assert_allclose(
        predicted[:50], [reference_predict(model, row) for row in features[3_000:3_050]]
    )


def test_classifies_unseen_documents(spark, model):
    scored_df = score_quality(documents(spark, map(styled, range(400, 600))), model)
    for doc_id, score in collect_sorted_rows(scored_df, "doc_id", "score"):
        assert (score >= 0.7) == (doc_id % len(TEXT_FORMATTERS) == 0)


def test_long_document_score_reflects_entire_text(spark, model):
    text = f"{generate_text(1, 5_000)} {'$$$ '.join(words(2, 300_000))}"
    assert score_quality(documents(spark, [text]), model).first().score < 0.3


def test_scores_edge_case_and_duplicate_rows_and_overwrites_score_column(spark, model):
    rows = [(None, text, "x") for text in EDGE_CASE_TEXTS * 2]
    scored_df = score_quality(
        frame(spark, "doc_id bigint, text string, score string", rows), model
    )
    text_scores = collect_sorted_rows(scored_df, "text", "score")
    assert len(text_scores) == 2 * len(set(text_scores)) == len(rows)
    assert dict(text_scores)[None] == dict(text_scores)[""]
    assert all(0 <= score <= 1 for _, score in text_scores)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(0, 0), (0, 1)], 0), ([(0, 1)], 1)]
)
def test_scores_are_constant_without_both_classes(spark, labels, score):
    docs_df = documents(spark, [generate_text(1), None])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, frame(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * 2, abs=1e-5
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_quality(
        docs_df, fit_quality_model(docs_df, frame(spark, LABELS_SCHEMA, [(1, 0)]))
    ).isEmpty()
