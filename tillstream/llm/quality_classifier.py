"""Document quality classifier using boosted trees over language-independent features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillstream.llm.arrays import (
    to_list_array,
    flatten_matrix,
    flag_duplicates_in_row,
    row_sums,
)
from tillstream.llm.batches import Columns, sanitize_text, with_computed_columns
from tillstream.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from tillstream.llm.sampling import bounded_sample
from tillstream.llm.text import Lines, count_character_classes

# Word lengths in bytes. Function words are at most SHORT_WORD long; few words reach LONG_WORD.
SHORT_WORD, LONG_WORD = 3, 20


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, character, word length and repetition features per text. All are finite."""
    lines = Lines.of(texts)
    class_counts = count_character_classes(texts)
    words = lines.words.regrouped(lines.offsets)
    word_lengths = words.ends - words.starts
    char_counts = sum(class_counts.values())
    non_blank_lines = lines.per_text(lines.words.counts > 0)
    is_duplicate = flag_duplicates_in_row(words.hashes, words.offsets, with_first=False)
    word_totals = {
        "word_length": row_sums(word_lengths, words.offsets),
        "short_words": row_sums(word_lengths <= SHORT_WORD, words.offsets),
        "long_words": row_sums(word_lengths >= LONG_WORD, words.offsets),
        "repeated_words": row_sums(is_duplicate, words.offsets),
        "words_in_repeated_phrases": words.count_in_repeats(3),
        "words_in_repeated_lines": lines.per_text(
            lines.words.counts * lines.are_repeats()
        ),
        "lines_per_word": non_blank_lines,
    }
    return {
        "characters": char_counts,
        "words": words.counts,
        **{
            name: count / np.maximum(char_counts, 1)
            for name, count in class_counts.items()
        },
        **{
            name: count / np.maximum(words.counts, 1)
            for name, count in word_totals.items()
        },
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _build_feature_column(texts: pa.Array) -> Columns:
    return {"features": to_list_array(*flatten_matrix(_build_feature_matrix(texts)))}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model predicting ``labels.quality`` from ``text`` on up to ``max_examples`` documents.

    The tables are joined on ``doc_id``. The labels are sampled and broadcast, so no text is
    shuffled and only features are collected. Labels other than 0 and 1 are ignored, and duplicate
    ids keep their lowest label. With no training examples, every document scores about 1.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = bounded_sample(valid_labels, "doc_id", max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    with_features = with_computed_columns(
        labelled, sanitize_text("text"), _build_feature_column, "features array<double>"
    )
    deduplicated = with_features.groupBy("doc_id", "quality").agg(
        F.min("features").alias("features")
    )
    examples = deduplicated.toArrow().sort_by("doc_id")
    num_features = len(compute_document_statistics(pa.array([""])))
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_trees(features, examples["quality"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: BoostedTrees, *, name: str = "score"
) -> DataFrame:
    """Add column ``name`` with the probability of good quality, predicted from ``text`` alone.

    Null text is scored as empty. All rows are preserved, including duplicates, and an existing
    column with that name is overwritten. No shuffle is required.
    """
    return with_computed_columns(
        docs,
        sanitize_text("text"),
        lambda texts: {name: model.probabilities(_build_feature_matrix(texts))},
        f"`{name}` double",
    )
