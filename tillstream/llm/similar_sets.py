"""Build shingle sets and link similar texts within a bounded group of candidates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm import hyperminhash
from tillstream.llm.arrays import lengths_to_offsets, row_sums
from tillstream.llm.text import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Minimum Jaccard similarity between word shingle sets for two texts to be near duplicates."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                f"expected 1 to 100 percent and at least one word, got {self}"
            )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted sets meet the similarity threshold."""
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


class Candidate(NamedTuple):
    """A document prepared for pairwise comparison."""

    #: Id of the document's current connected component; initially its own id.
    component: int
    block: int
    registers: np.ndarray
    shingles: np.ndarray


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, with row offsets.

    A text shorter than one shingle yields a single shingle of all its words, or none if it has no
    words.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, offsets = words.shingles(shingle_words)
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    short_text_hashes = [
        xxhash.xxh3_64_intdigest(
            words.hashes[words.offsets[row] : words.offsets[row + 1]]
        )
        for row in np.flatnonzero(is_short)
    ]
    hashes = np.insert(
        hashes, offsets[:-1][is_short], np.array(short_text_hashes, np.uint64)
    )
    offsets = offsets + lengths_to_offsets(is_short)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))


def find_spanning_edges(
    candidates: Sequence[Candidate],
    similarity: SimilarityConfig,
    *,
    across_blocks: bool,
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between components that connects all similar candidates.

    Sketches prune most pairs, and the rest are verified on the full sets. Pairs already in the same
    component are skipped, so a large near-duplicate cluster costs about one comparison per member.
    """
    components, blocks, registers, shingle_sets = zip(*candidates)
    components = np.array(components)
    blocks = np.array(blocks)
    registers = np.array(registers)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    min_estimate = hyperminhash.min_estimate_threshold(similarity.percent / 100)
    for i, size in enumerate(sizes[:-1]):
        is_eligible = (components != components[i]) & (
            (blocks != blocks[i]) == across_blocks
        )
        is_eligible &= 100 * np.minimum(sizes, size) >= similarity.percent * np.maximum(
            sizes, size
        )
        eligible_indices = i + np.flatnonzero(is_eligible[i:])
        if not len(eligible_indices):
            continue
        estimates = hyperminhash.estimate_jaccard(
            registers[i], size, registers[eligible_indices], sizes[eligible_indices]
        )
        for j in eligible_indices[estimates >= min_estimate]:
            low, high = sorted((components[i], components[j]))
            if low != high and similarity.holds(shingle_sets[i], shingle_sets[j]):
                components[components == high] = low
                yield low, high
