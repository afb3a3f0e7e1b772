"""Byte-level BPE encoding and decoding of text columns, in constant working memory.

Both are map-only operations with no shuffle. The output matches the ``tokenizers`` library without
added special tokens, truncation or padding.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
)
from tillstream.llm.batches import sanitize_text, with_computed_columns
from tillstream.llm.bpe_merges import NO_TOKEN, MergeList, byte_alphabet, read_merges
from tillstream.llm.bpe_pieces import CONTEXT_BYTES, flag_piece_starts

# Block sizes for encoding and decoding. Within a block, each distinct piece is encoded only once.
BLOCK_BYTES = 2 << 20
BLOCK_TOKENS = 1 << 16


class ByteBpe:
    """Byte-level BPE tokenizer defined by a vocabulary and merge rules."""

    def __init__(self, description: Mapping[str, Any], block_bytes: int = BLOCK_BYTES):
        _validate_byte_level_bpe(description)
        vocab = description["model"]["vocab"]
        char_to_byte = byte_alphabet()
        self._specials = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._specials.items()}
        # Unknown ids map to an extra, empty entry at the end.
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        byte_ids = [vocab[char] for char in char_to_byte]
        lengths = list(map(len, tokens))
        self.merges = MergeList(byte_ids, read_merges(description["model"]), lengths)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._context = CONTEXT_BYTES + max(map(len, self._specials), default=0)
        self._block_bytes = max(block_bytes, self.merges.window + self._context)

    @classmethod
    def from_file(cls, path: str, block_bytes: int = BLOCK_BYTES) -> ByteBpe:
        """Load a ``tokenizers`` JSON file. Only the driver needs access to it."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")), block_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = get_byte_buffers(texts)
        ids = np.concatenate(
            [np.empty(0, np.int32), *self.emit_tokens(data, text_offsets)]
        )
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self.merges.lengths[ids]), text_offsets),
        )

    def emit_tokens(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Encode concatenated texts block by block, yielding token ids once they are final."""
        position = 0
        lookahead = max(self.merges.lookahead, self._context)
        while position < len(data):
            stop = min(position + self._block_bytes, len(data))
            low = max(position - self._context, 0)
            high = min(stop + self._context, len(data))
            local_offsets = (
                text_offsets[(text_offsets >= low) & (text_offsets < high)] - low
            )
            is_start = flag_piece_starts(data[low:high], local_offsets, self._specials)[
                position - low : stop - low
            ]
            is_start[0] = True
            piece_offsets = np.append(np.flatnonzero(is_start), len(is_start))
            ids = self._encode_pieces(
                to_binary_array(data[position:stop], piece_offsets)
            )
            if stop < len(data):
                token_ends = position + np.cumsum(self.merges.lengths[ids])
                ids = ids[: np.searchsorted(token_ends, stop - lookahead, side="right")]
                stop = token_ends[len(ids) - 1]
            yield ids
            position = stop

    def _encode_pieces(self, pieces: pa.Array) -> np.ndarray:
        dict_array = pieces.dictionary_encode()
        data, offsets = get_byte_buffers(dict_array.dictionary)
        special_indices = pc.index_in(
            dict_array.dictionary, pa.array(list(self._specials), pa.binary())
        )
        is_regular = np.asarray(special_indices.is_null())
        token_at_byte = self.merges.transduce(
            data, offsets[:-1][is_regular], offsets[1:][is_regular]
        )
        special_ids = np.array(list(self._specials.values()), np.int32)
        token_at_byte[offsets[:-1][~is_regular]] = special_ids[
            special_indices.drop_null().to_numpy()
        ]
        token_starts = np.flatnonzero(token_at_byte != NO_TOKEN)
        encoded = to_binary_array(
            token_at_byte[token_starts], np.searchsorted(token_starts, offsets)
        )
        return get_byte_buffers(encoded.take(dict_array.indices))[0].view(np.int32)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        ids, offsets = flatten_list_array(id_lists)
        ids = ids.fill_null(NO_TOKEN).to_numpy()
        rows = (ids[start:end] for start, end in pairwise(offsets))
        blocks = (
            np.split(row, range(BLOCK_TOKENS, len(row), BLOCK_TOKENS)) for row in rows
        )
        return ["".join(self.emit_text(row_blocks)) for row_blocks in blocks]

    def emit_text(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode blocks of token ids incrementally, yielding the text for each block.

        The only state kept between blocks is an incomplete UTF-8 sequence of up to three bytes.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        unknown_id = len(self._tokens) - 1
        for ids in blocks:
            token_bytes = self._tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            yield decoder.decode(get_byte_buffers(token_bytes)[0].tobytes())
        yield decoder.decode(b"", final=True)


def encode_texts(
    df: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    Null or empty text produces no tokens. A special token's string in the text is encoded as that
    token. All rows are preserved, including duplicates.
    """
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(bpe)
    return with_computed_columns(
        df,
        sanitize_text(text),
        lambda texts: {ids: broadcast_bpe.value.encode(texts)},
        f"`{ids}` array<int>",
        BLOCK_BYTES,
    )


def decode_ids(
    df: DataFrame, bpe: ByteBpe, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add or replace the ``text`` column with the decoded ``ids``.

    A null list decodes to an empty string. Null and unknown ids are skipped, special tokens are
    kept, and invalid UTF-8 becomes U+FFFD. All rows are preserved, including duplicates.
    """
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(bpe)
    return with_computed_columns(
        df,
        col(ids),
        lambda id_lists: {text: broadcast_bpe.value.decode(id_lists)},
        f"`{text}` string",
    )


def _validate_byte_level_bpe(description: Mapping[str, Any]) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_model_options)
        or any(
            token.get(name)
            for token in description["added_tokens"]
            for name in unsupported_token_options
        )
        or not all(token.get("special") for token in description["added_tokens"])
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix or suffix is supported"
        )
