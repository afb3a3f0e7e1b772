"""BPE merge rules implemented as a transducer with bounded lookahead.

Later input can change a tokenization only a bounded distance back (Berglund and van der Merwe,
2023). Input of any length can therefore be processed with a fixed-size sliding window: tokens that
end at least that far from the end of the window are final.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd

from tillstream.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

NO_TOKEN = -1


def byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Spaces and non-printable bytes use U+0100 onward."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def read_merges(model: Mapping[str, Any]) -> list[tuple[int, int, int]]:
    """Parse the merge rules of a tokenizer's ``model`` section as ``(left, right, merged)`` ids."""
    vocab = model["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]


def compute_lookahead_bytes(
    merges: Sequence[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return how many bytes must follow a token for it to be final under the given merge rules.

    Consider tokenizing a text and an extension of it, one ``(left, right, merged)`` rule at a time.
    The end of their common token prefix moves back only when a rule merges across that boundary in
    one of them. ``max_backtrack[t]`` is how far the remaining rules can move the boundary when
    ``t`` is the token right after it.
    """
    max_backtrack = [0] * len(lengths)
    for left, right, merged in reversed(merges):
        later_backtrack = max(max_backtrack[left], max_backtrack[merged])
        max_backtrack[left] = later_backtrack
        max_backtrack[right] = max(
            max_backtrack[right], lengths[left] + later_backtrack
        )
    return max(max_backtrack, default=0)


class MergeList:
    """Applies ranked ``(left, right, merged)`` rules to a batch of independent byte sequences."""

    def __init__(
        self,
        byte_ids: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
        lengths: Sequence[int],
    ):
        last_rank_by_token = {
            merged: rank for rank, (_, _, merged) in enumerate(merges)
        }
        for rank, (left, right, _) in enumerate(merges):
            if (
                max(last_rank_by_token.get(left, -1), last_rank_by_token.get(right, -1))
                >= rank
            ):
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        #: Length of each token in bytes.
        self.lengths = np.array(lengths, np.int32)
        self.lookahead = compute_lookahead_bytes(merges, lengths)
        #: Window size in bytes, chosen so that at least half of a full window is emitted.
        self.window = 2 * (self.lookahead + max(lengths))
        self._byte_ids = np.array(byte_ids, np.int32)
        left_ids, right_ids, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(self._pair_keys(left_ids, right_ids))

    def transduce(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token id starting at each byte of the given pieces, ``NO_TOKEN`` elsewhere."""
        token_at_byte = np.full(len(data), NO_TOKEN, np.int32)
        while len(starts):
            sizes = np.minimum(ends - starts, self.window)
            positions = concat_ranges(starts, sizes)
            offsets = lengths_to_offsets(sizes)
            tokens = self._merge(data[positions], offsets)
            safe_ends = np.where(
                starts + sizes == ends, ends, starts + sizes - self.lookahead
            )
            lengths = self.lengths[tokens]
            is_final = (tokens != NO_TOKEN) & (
                positions + lengths <= safe_ends.repeat(sizes)
            )
            token_at_byte[positions[is_final]] = tokens[is_final]
            starts = starts + row_sums(lengths * is_final, offsets)
            starts, ends = starts[starts < ends], ends[starts < ends]
        return token_at_byte

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize a batch of windows. Each iteration applies every window's best-ranked rule."""
        result = np.full(len(data) + 1, NO_TOKEN, np.int32)
        no_merge_rank = len(self._pairs)
        # A NO_TOKEN separator before each window prevents merges across windows.
        tokens = np.insert(self._byte_ids[data], offsets[:-1], NO_TOKEN)
        positions = np.insert(
            np.arange(len(data), dtype=np.int32), offsets[:-1], len(data)
        )
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        while len(tokens):
            window_starts = np.flatnonzero(tokens == NO_TOKEN)
            best_ranks = np.minimum.reduceat(ranks, window_starts).repeat(
                np.diff(window_starts, append=len(tokens))
            )
            is_active = best_ranks != no_merge_rank
            done_idx = np.flatnonzero(~is_active)
            merge_idx = np.flatnonzero((ranks == best_ranks) & is_active)
            result[positions[done_idx]] = tokens[done_idx]
            # Pairs overlap in a run of identical tokens, so merge every other pair from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            tokens[merge_idx], is_active[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                False,
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active_idx = np.flatnonzero(is_active)
            tokens = tokens[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(
                tokens[stale_idx], tokens.take(stale_idx + 1, mode="wrap")
            )
        return result[:-1]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if no rule matches."""
        ranks = self._pairs.get_indexer(self._pair_keys(left_ids, right_ids))
        return np.where(ranks < 0, len(self._pairs), ranks).astype(np.int32)

    @staticmethod
    def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return (left_ids.astype(np.int64) << 32) + right_ids
