"""Test language identification: parsing against brute force, held-out accuracy and edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tillstream.llm.language import fit_language_model, identify_languages
from tillstream.llm.suffix_automaton import PADDING_BYTE, SuffixAutomaton

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 80, lang))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [(None, generate_text(1)), ("north", None), ("digits", "1 2 3")]
    return fit_language_model(
        frame(spark, LABELLED_SCHEMA, rows + rows[:1] * 100 + invalid_rows)
    )


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    while text:
        match_lengths = [
            length for length in range(1, len(text) + 1) if text[:length] in reference
        ]
        text, n_phrases = text[max(match_lengths, default=1) :], n_phrases + 1
    return n_phrases


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=5),
)
def test_automaton_phrase_counts_match_greedy_parse(reference, texts):
    padded_texts = [
        list(text.encode().ljust(30, bytes([PADDING_BYTE]))) for text in texts
    ]
    counts = SuffixAutomaton.of(reference.encode()).count_phrases(
        np.array(padded_texts, np.uint8).T
    )
    assert counts.tolist() == [
        count_greedy_phrases(text.encode(), reference.encode()) for text in texts
    ]


def test_identifies_unseen_uppercase_texts(spark, model):
    rows = [
        (lang, generate_text(-n, 4, lang).upper())
        for lang in SYLLABLES
        for n in range(1, 50)
    ]
    predictions = collect_sorted_rows(
        identify_languages(frame(spark, LABELLED_SCHEMA, rows), model)
    )
    assert set(model) == set(SYLLABLES)
    assert all(
        lang == predicted and 0.5 < score <= 1
        for lang, _, predicted, score, _ in predictions
    )


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(1, 20_000, 'north')} {generate_text(2, 300_000, 'east')}"
    assert collect_sorted_rows(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == [("east",)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, EDGE_CASE_TEXTS), model)
    )
    for _, text, lang, score, entropy in predictions:
        assert (lang == "und") == (score == 0) == (entropy is None)
        assert (lang == "und") != any(map(str.isalpha, text or ""))


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        frame(
            spark, LABELLED_SCHEMA, [("b", generate_text(1)), ("a", generate_text(1))]
        )
    )
    predictions_df = identify_languages(
        documents(spark, [generate_text(2)]), tied_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark, model):
    docs = frame(
        spark,
        "doc_id bigint, text string, score string",
        [(None, generate_text(99), "x")] * 2,
    )
    predictions_df = identify_languages(docs.withColumn("lang_pred", lit(1)), model)
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
        == [(None, "south", 1.0)] * 2
    )


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    predictions_df = identify_languages(
        documents(spark, ["a"]), fit_language_model(frame(spark, LABELLED_SCHEMA, []))
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="at most 500"):
        fit_language_model(
            frame(spark, LABELLED_SCHEMA, [(str(i), "a") for i in range(501)])
        )
