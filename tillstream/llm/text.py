"""Vectorized word splitting, shingling, line splitting and character counts for text arrays.

Words are delimited by spaces and the ASCII control characters from tab to carriage return.
Words, shingles and lines are compared by their 64-bit hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    flag_duplicates_in_row,
    row_sums,
)

# Character classes, identified by the leading UTF-8 byte. Unlisted characters count as ``other``.
CHARACTER_CLASSES = {
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "symbol": b"#*$%&<>",
    "bar": b"|",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Words:
    """The flattened words of a text array. Text ``i`` spans ``offsets[i]`` to ``offsets[i+1]``."""

    hashes: np.ndarray
    #: Start and end byte offsets of each word in the concatenated text buffer.
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words. The array must not contain nulls."""
        data, byte_offsets = get_byte_buffers(texts)
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            hash_byte_ranges(data, starts, ends),
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def regrouped(self, text_offsets: np.ndarray) -> Words:
        """Merge consecutive texts by ``text_offsets``, e.g. to group lines into documents."""
        return replace(self, offsets=self.offsets[text_offsets])

    def run_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Hashes that overrun their text are invalid."""
        ngram_hashes, current_length = self.hashes, 1
        while current_length < n:
            step = min(current_length, n - current_length)
            ngram_hashes = mix64(
                ngram_hashes * GOLDEN_GAMMA + np.roll(ngram_hashes, -step)
            )
            current_length += step
        return ngram_hashes

    def run_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word indices of all complete n-grams, with per-text offsets."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), lengths_to_offsets(
            ngram_counts
        )

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams in order, with per-text offsets."""
        start_indices, offsets = self.run_starts(n)
        return self.run_hashes(n)[start_indices], offsets

    def count_in_repeats(self, n: int) -> np.ndarray:
        """Count the words of each text covered by an n-gram that occurs in it more than once."""
        start_indices, offsets = self.run_starts(n)
        ngram_hashes = self.run_hashes(n)[start_indices]
        duplicate_starts = start_indices[
            flag_duplicates_in_row(ngram_hashes, offsets, with_first=True)
        ]
        in_duplicate = np.zeros(len(self.hashes), bool)
        for position in range(n):
            in_duplicate[duplicate_starts + position] = True
        return row_sums(in_duplicate, self.offsets)


@dataclass(frozen=True)
class Lines:
    """The flattened lines of a text array, split on line feeds."""

    texts: pa.Array
    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        """Split non-null texts into lines. An empty text yields one empty line."""
        lines, offsets = flatten_list_array(pc.split_pattern(texts, "\n"))
        return cls(lines, Words.of(lines), offsets)

    def are_repeats(self) -> np.ndarray:
        """Flag non-blank lines that duplicate an earlier line of the same text."""
        data, byte_offsets = get_byte_buffers(self.texts)
        hashes = hash_byte_ranges(data, byte_offsets[:-1], byte_offsets[1:])
        return flag_duplicates_in_row(hashes, self.offsets, with_first=False) & (
            self.words.counts > 0
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values or flags for each text."""
        return row_sums(values, self.offsets)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by summing the hashes of its 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    block_sizes = np.minimum(np.repeat(ends - starts, block_counts) - block_offsets, 8)
    blocks = uint64_view[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * block_sizes
    ).view(np.uint64)
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        mix64(blocks + GOLDEN_GAMMA * (block_offsets + block_sizes).view(np.uint64)),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


def count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's code points by character class. The counts sum to the text's length."""
    class_names = [*CHARACTER_CLASSES, "other"]
    byte_to_class = np.full(256, class_names.index("other"))
    for class_index, class_bytes in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_index
    byte_to_class[list(CONTINUATION_BYTES)] = len(class_names)
    data, byte_offsets = get_byte_buffers(texts)
    num_bins = len(class_names) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_bins, np.diff(byte_offsets)
    ) + byte_to_class.take(data)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_bins).reshape(
        -1, num_bins
    )
    return dict(zip(class_names, counts.T))
