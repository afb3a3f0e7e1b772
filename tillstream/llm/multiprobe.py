"""Gaussian (2-stable) LSH with query-directed probing (Datar et al., 2004; Lv et al., 2007).

Each hash function projects a point onto a random direction and quantizes the result into slots. A
bucket combines one slot from each of a table's functions. A query near a slot boundary is likely to
have neighbors in the adjacent slot, so nearby buckets are also probed, most promising first.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import product

import numpy as np

from tillstream.llm.arrays import mix64

# Maximum number of buckets that a query considers per table.
NUM_PERTURBATIONS = 256
# Calibration grid: hash functions per table, and slot widths relative to mean neighbor distance.
HASH_FUNCTION_COUNTS = (1, 2, 4, 6, 8, 10, 12, 16, 20, 28)
RELATIVE_BUCKET_WIDTHS = (1.5, 2.5, 4.0)
# Approximate cost of shuffling and looking up one probe, relative to scoring one candidate.
PROBE_COST = 4


def to_index_points(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors to the unit sphere, reducing maximum inner product to nearest neighbor search."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def to_query_points(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize queries and append a zero coordinate (Neyshabur and Srebro, 2015)."""
    return np.pad(
        vectors / np.hypot.reduce(vectors, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


@dataclass(frozen=True)
class LshTables:
    """LSH tables for points on the unit sphere. The fields fully determine the projections."""

    dimensions: int
    tables: int
    functions: int
    width: float
    #: Total number of buckets probed per query, across all tables.
    probes: int

    @classmethod
    def exhaustive(cls, dimensions: int) -> LshTables:
        """Return a brute-force configuration, with slots so wide that two probes cover all points."""
        return cls(dimensions, tables=1, functions=1, width=1e6, probes=2)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key per table. Keys are non-negative and differ by table."""
        return _clear_sign_bit(self._buckets(self._positions(points)))

    def probe_keys(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, ordered by estimated success probability.

        The probability that a bucket contains a neighbor decreases with the sum of squared
        distances to the slot boundaries crossed to reach it.
        """
        positions, (_, _, strides) = self._positions(points), self._lines
        lower_distances = positions % 1
        distances = np.concatenate([lower_distances, 1 - lower_distances], axis=2)
        boundary_order = distances.argsort(axis=2)
        key_deltas = np.take_along_axis(
            np.hstack([-strides, strides])[None], boundary_order, axis=2
        )
        perturbations = perturbation_sets(self.functions).T
        costs = (
            np.take_along_axis(distances, boundary_order, axis=2) ** 2 @ perturbations
        )
        buckets = self._buckets(positions)[:, :, None] + key_deltas @ perturbations
        top_probes = costs.reshape(len(points), -1).argsort(axis=1, kind="stable")[
            :, : self.probes
        ]
        return _clear_sign_bit(
            np.take_along_axis(buckets.reshape(len(points), -1), top_probes, 1)
        )

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(0)
        shape = (self.tables, self.functions)
        directions = rng.standard_normal(
            (self.dimensions, self.tables * self.functions)
        )
        # Large offsets prevent slot indices, and therefore keys, from colliding across tables.
        return directions, rng.uniform(0, 2**20, shape), rng.integers(2**63, size=shape)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        directions, offsets, _ = self._lines
        return (points @ directions).reshape(-1, *offsets.shape) / self.width + offsets

    def _buckets(self, positions: np.ndarray) -> np.ndarray:
        """Hash slot indices linearly (mod 2**64), so moving to an adjacent slot adds a constant."""
        return (np.floor(positions).astype(np.int64) * self._lines[2]).sum(axis=2)


def _clear_sign_bit(keys: np.ndarray) -> np.ndarray:
    return keys & (2**63 - 1)


@cache
def perturbation_sets(functions: int) -> np.ndarray:
    """Return masks of the slot boundaries to cross, indexed by distance rank, cheapest set first.

    Sets are generated from a min-heap on expected cost, by shifting the last rank or appending the
    next one. Ranks ``i`` and ``2 * functions - 1 - i`` are opposite boundaries of the same slot, so
    a valid set cannot contain both.
    """
    n_boundaries = 2 * functions
    costs = ((np.arange(n_boundaries) + 1) / (n_boundaries + 1)) ** 2
    sets, heap = [()], [(costs[0], (0,))]
    while heap and len(sets) < NUM_PERTURBATIONS:
        _, ranks = heapq.heappop(heap)
        if not any(n_boundaries - 1 - rank in ranks for rank in ranks):
            sets.append(ranks)
        if (next_rank := ranks[-1] + 1) < n_boundaries:
            for successor in ((*ranks[:-1], next_rank), (*ranks, next_rank)):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [[rank in ranks for rank in range(n_boundaries)] for ranks in sets], np.int64
    )


def calibrate(
    queries: np.ndarray,
    neighbors: np.ndarray,
    query_indices: np.ndarray,
    sample_points: np.ndarray,
    *,
    total: int,
    tables: int,
    recall: float,
) -> LshTables:
    """Return the lowest-cost LSH configuration that achieves ``recall`` on the given queries.

    ``query_indices`` maps each true neighbor to its query. ``sample_points`` is a sample of all
    ``total`` points, used to estimate the size of the probed buckets.
    """
    mean_distance = max(
        np.linalg.norm(neighbors - queries[query_indices], axis=1).mean(), 1e-3
    )
    # Salt the keys per query so that a single lookup handles all queries.
    salts = mix64(np.arange(len(queries))).view(np.int64)[:, None]
    best = LshTables.exhaustive(queries.shape[1])
    best_cost = math.inf
    for functions, relative_width in product(
        HASH_FUNCTION_COUNTS, RELATIVE_BUCKET_WIDTHS
    ):
        width = float(relative_width * mean_distance)
        trial = LshTables(
            queries.shape[1], tables, functions, width, tables * NUM_PERTURBATIONS
        )
        probe_keys = trial.probe_keys(queries)
        ranks = _find_probe_ranks(
            probe_keys + salts, trial.keys(neighbors) + salts[query_indices]
        )
        probes = int(np.quantile(ranks.min(axis=1), recall, method="higher")) + 1
        if probes > probe_keys.shape[1]:
            continue
        sample_keys = np.sort(trial.keys(sample_points), axis=None)
        top_keys = probe_keys[:, :probes]
        hits = np.searchsorted(sample_keys, top_keys, "right") - np.searchsorted(
            sample_keys, top_keys
        )
        cost = PROBE_COST * probes + hits.sum(axis=1).mean() * total / len(
            sample_points
        )
        if cost < best_cost:
            best = replace(trial, probes=probes)
            best_cost = cost
    return best


def _find_probe_ranks(probe_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's column index in ``probe_keys``, or the column count if it is not found."""
    order = probe_keys.argsort(axis=None)
    n_probes = probe_keys.shape[1]
    indices = order.take(
        np.searchsorted(probe_keys.ravel(), keys, sorter=order), mode="clip"
    )
    return np.where(probe_keys.take(indices) == keys, indices % n_probes, n_probes)
