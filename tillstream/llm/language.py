"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that also occur in a language's training sample. Encoding
a phrase takes about log2(sample length) bits, so the phrase count times that cost, per byte,
estimates the text's cross-entropy. The language with the lowest cross-entropy is predicted.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    substring,
)

from tillstream.llm.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tillstream.llm.batches import Columns, sanitize_text, with_computed_columns
from tillstream.llm.sampling import bounded_sample
from tillstream.llm.suffix_automaton import PADDING_BYTE, SuffixAutomaton

UNDETERMINED = "und"
# Bounds the model size. More labels than this suggest a mistake, such as passing an id column.
MAX_LANGUAGES = 500
# Texts are parsed in full, in blocks processed in lockstep. Phrases never span blocks.
BLOCK_BYTES = 256
# Large enough to amortize the cost of building each language's parsing table.
CHUNK_BYTES = 4 << 20

LanguageModel = Mapping[str, SuffixAutomaton]


def fit_language_model(
    labelled_df: DataFrame, *, texts_per_language: int = 256, sample_bytes: int = 32_768
) -> LanguageModel:
    """Build one suffix automaton per ``lang`` value from a bounded sample of its ``text``.

    Up to ``texts_per_language`` distinct texts contribute equally to a training sample of at most
    ``sample_bytes``. Rows with no label or no letters are ignored, and an empty DataFrame produces
    an empty model.
    """
    valid_df = labelled_df.select("lang", sanitize_text("text").alias("text")).where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    if (
        num_languages := labelled_df.agg(count_distinct("lang")).first()[0]
    ) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values; at most {MAX_LANGUAGES} are supported"
        )
    sample_df = bounded_sample(valid_df, "text", texts_per_language, per=["lang"])
    # Cap each text at one eighth of the training sample.
    excerpts_df = sample_df.select("lang", _middle_substring(lit(sample_bytes // 8)))
    length_per_text = sample_bytes / count("*").over(Window.partitionBy("lang"))
    excerpts_by_lang = excerpts_df.select(
        "lang", _middle_substring(length_per_text.cast("int"))
    ).groupBy("lang")
    return {
        lang: SuffixAutomaton.of(_build_training_sample(texts)[:sample_bytes])
        for lang, texts in excerpts_by_lang.agg(collect_list("text")).collect()
    }


def _middle_substring(length: Column) -> Column:
    """Take ``length`` characters from the middle of ``text``, which has the least boilerplate."""
    start = greatest((F.length("text") - length) / 2, lit(0)).cast("int") + 1
    return substring("text", start, length).alias("text")


def _build_training_sample(texts: Sequence[str]) -> bytes:
    return normalize_to_letters(pa.array(sorted(texts)))[0].tobytes()


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``bits_per_byte``, using each row's full ``text``.

    The score is the predicted language's likelihood, normalized over all languages; ties are broken
    alphabetically. Null text, text without letters, or an empty model produces ``und`` with a score
    of 0 and null entropy. Rows are scored independently and all are preserved, including
    duplicates. No shuffle is needed.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        dict(sorted(model.items()))
    )
    return with_computed_columns(
        docs_df,
        sanitize_text("text"),
        lambda texts: _predict_languages(texts, broadcast_model.value),
        "lang_pred string, score double, bits_per_byte double",
        CHUNK_BYTES,
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> Columns:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model and has_letters.any():
        data, offsets = normalize_to_letters(texts.filter(has_letters))
        blocks, block_offsets = _to_padded_blocks(data, offsets)
        bits = np.array(
            [
                row_sums(automaton.count_phrases(blocks), block_offsets)
                * np.log2(automaton.text_length + 256)
                for automaton in model.values()
            ]
        )
        predictions[has_letters] = np.array(list(model), object)[bits.argmin(axis=0)]
        scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        entropies[has_letters] = bits.min(axis=0) / np.diff(offsets)
    return {
        "lang_pred": predictions,
        "score": scores,
        "bits_per_byte": pa.array(entropies, from_pandas=True),
    }


def normalize_to_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of lowercased texts, with one space around each letter run."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[
        [byte for byte in range(128) if chr(byte) not in string.ascii_lowercase]
    ] = ord(" ")
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    data, offsets = get_byte_buffers(padded)
    data = byte_map[data]
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == ord(" ")) & (data[:-1] == ord(" "))
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _to_padded_blocks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded matrix with one block per column, and each text's column offsets."""
    lengths = np.diff(offsets)
    block_counts = -(-lengths // BLOCK_BYTES)
    remaining_bytes = np.repeat(lengths, block_counts) - BLOCK_BYTES * concat_ranges(
        0, block_counts
    )
    blocks = np.full((len(remaining_bytes), BLOCK_BYTES), PADDING_BYTE, np.uint8)
    blocks[np.arange(BLOCK_BYTES) < remaining_bytes[:, None]] = data
    return np.ascontiguousarray(blocks.T), lengths_to_offsets(block_counts)
