"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillstream.llm.batches import Columns, map_chunks, sanitize_text
from tillstream.llm.bpe_merges import NO_TOKEN, MergeList, byte_alphabet, read_merges

#: Storage dtype of token ids in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks have more duplicate words. The word cache uses about 30 MB per worker.
CHUNK_BYTES = 4 << 20
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 10_000
# Matches empty strings, whitespace, control characters and code points new to recent Unicode.
UNUSUAL_CHARACTER_PATTERN = r"^$|[^\pL\pM\pN\pP\pS]"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


class WordEncoder:
    """Encoder for BPE tokenizers with an end-of-word suffix that caches token ids per word.

    The ``tokenizers`` library spends most of its time tracking offsets. For ordinary words it is
    therefore used only for normalization, and the BPE merges are applied in bulk. All other words
    fall back to the library's full encoder.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piece_or_space = regex.compile(f"{_get_pretokenizer_pattern(config)}| ")
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._unusual = "|".join([UNUSUAL_CHARACTER_PATTERN, *added_token_patterns])
        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        # The last byte of a pre-token uses its end-of-word symbol, at an offset of 256.
        symbol_ids = [
            vocab[byte + suffix]
            for suffix in ("", word_suffix)
            for byte in byte_alphabet()
        ]
        token_lengths = [
            len(token.removesuffix(word_suffix))
            for token in sorted(vocab, key=vocab.get)
        ]
        self._merges = MergeList(
            symbol_ids, read_merges(config["model"]), token_lengths
        )
        self._words = pa.array([], pa.large_string())
        self._ids_of_words = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, with per-text offsets."""
        words, offsets = flatten_list_array(pc.ascii_split_whitespace(texts))
        dict_encoded = words.dictionary_encode()
        data, byte_offsets = get_byte_buffers(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any cache misses."""
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words = self._words[: REMEMBERED_WORDS // 2]
            self._ids_of_words = self._ids_of_words[: REMEMBERED_WORDS // 2]
        unique_words, cache_indices = unique_words.cast(pa.large_string()), np.full(
            len(unique_words), -1
        )
        match_indices = pc.index_in(self._words, unique_words)
        cache_indices[match_indices.drop_null()] = np.flatnonzero(
            match_indices.is_valid()
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batch_starts = range(0, len(new_words), WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words.slice(start, WORDS_PER_CALL))
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids_of_words = pa.concat_arrays([self._ids_of_words, *new_ids])
        return self._ids_of_words.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(words, self._unusual)
        fallback_ids = [
            np.array(
                self._tokenizer.encode(word, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            ).tobytes()
            for word in words.filter(needs_fallback).to_pylist()
        ]
        fast_path_ids = self._encode_ordinary(
            np.asarray(pc.if_else(needs_fallback, "placeholder", words))
        )
        return pc.replace_with_mask(
            fast_path_ids, needs_fallback, pa.array(fallback_ids, pa.binary())
        )

    def _encode_ordinary(self, words: np.ndarray) -> pa.Array:
        text = self._tokenizer.normalizer.normalize_str(" ".join(words)) + " "
        data, offsets = get_byte_buffers(
            pa.array(self._piece_or_space.findall(text), pa.large_string())
        )
        symbols = data.astype(np.uint16)
        is_pretoken = data[offsets[:-1]] != ord(" ")
        symbols[offsets[1:] - 1] += 256
        ids_by_byte = self._merges.transduce(
            symbols, offsets[:-1][is_pretoken], offsets[1:][is_pretoken]
        )
        token_positions = np.flatnonzero(ids_by_byte != NO_TOKEN)
        word_offsets = np.searchsorted(
            token_positions, np.append(0, offsets[1:][~is_pretoken])
        )
        return to_binary_array(
            ids_by_byte[token_positions].astype(TOKEN_ID_DTYPE), word_offsets
        )


def _get_pretokenizer_pattern(description: Mapping[str, Any]) -> str:
    """Return the pre-tokenizer regex, or raise ``ValueError`` if the tokenizer is unsupported."""
    match description:
        case {
            "model": {"type": "BPE", "end_of_word_suffix": str(), "dropout": None},
            "normalizer": dict(),
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if " " not in "".join(regex.findall(pattern, " a 1 . ")):
            return pattern
    raise ValueError(
        "only byte-level BPE that marks word ends and drops white space is supported"
    )


def tokenize_into_pieces(
    docs: DataFrame, path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize the ``text`` column and split each document into pieces of ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` packed as little-endian 32-bit
    integers. Each document ends with ``end_id``, and only its last piece may be shorter.

    ``path`` is a ``tokenizers`` file for a tokenizer that marks word ends and drops whitespace.
    It is read on the driver and broadcast to the executors.

    A null or empty text yields only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. No shuffle is required.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(path))

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
        }

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(texts, tokenize_chunk, schema, CHUNK_BYTES)
