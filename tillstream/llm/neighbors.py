"""Approximate nearest neighbour search by inner product, using multiprobe LSH.

Buckets are grouped into cells of bounded size. Each vector is shuffled to the cell of its bucket in
each hash table, and each query to the cells of the buckets it probes. Candidates are scored exactly
within each cell, and the per-cell top-k results are merged for each query. Skewed cells are salted
on both the vector side and the query side.

Inputs have the columns ``vec_id`` and ``embedding``. A row is ignored if its id or vector is null,
its vector is zero or has a null or non-finite component, or its dimension is not the most common
one in the searched table. Rows are deduplicated by id, keeping the smallest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    hypot,
    isnotnull,
    lit,
    mode,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm.arrays import (
    flatten_list_array,
    to_list_array,
    flatten_matrix,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_list_array,
    run_offsets,
)
from tillstream.llm.batches import Columns, map_chunks, with_computed_columns
from tillstream.llm.multiprobe import (
    LshTables,
    to_index_points,
    to_query_points,
    calibrate,
)
from tillstream.llm.sampling import bounded_sample
from tillstream.plans.lineage import materialize, stores_result
from tillstream.plans.skew import get_shuffle_partitions

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
# Scores are negated so an ascending sort puts the highest first and breaks ties by smaller id.
PARTIAL_RESULT_SCHEMA = (
    "query_id bigint, best array<struct<negated double, vec_id bigint>>"
)
# Every query probes this bucket of the largest-norm vectors, so it always has enough candidates.
FALLBACK_BUCKET_KEY = -1
QUERIES_PER_CHUNK = 256
SCORES_PER_CHUNK = 1 << 19
MERGE_FAN_IN = 256


@dataclass(frozen=True)
class IndexConfig:
    """Settings for calibrating and partitioning the index."""

    #: Target recall on the sampled queries.
    recall: float = 0.96
    #: Number of hash tables. Each vector is shuffled once per table.
    tables: int = 4
    #: Maximum sample sizes for tuning the slot width, hash functions and probes.
    sample_queries: int = 256
    sample_vectors: int = 4096
    #: Approximate number of vector components per task. Query components have the same limit.
    cell_values: int = 1 << 20


@stores_result
def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    indexing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors as ``(query_id, rank, vec_id, score)``.

    The score is the exact inner product in double precision. Ties are broken by smaller id, and a
    query never matches its own id. A query with ``k`` or fewer candidates returns all of them, and
    a query with no candidates returns no rows.
    """
    vectors, queries, dimensions = _prepare_inputs(vectors, queries)
    # Only the first k identical vectors can be returned, plus one in case the query is among them.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = materialize(
        vectors.withColumn("copy", duplicate_rank).filter(col("copy") <= k + 1)
    )
    total, max_norm = vectors.agg(F.count("*"), F.max("norm")).first()
    queries = materialize(queries)
    if not total or queries.isEmpty():
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    tables = _fit_hash_tables(vectors, queries, k, indexing, total, max_norm)

    rows_per_cell = max(1, indexing.cell_values // dimensions)
    cells = 1 + math.ceil(tables.tables * total / rows_per_cell)
    entries = _build_index_entries(vectors, tables, max_norm, k).withColumn(
        "cell", col("key") % cells
    )
    probes = map_chunks(
        queries,
        partial(_build_probes, tables=tables, cells=cells),
        "cell bigint, query_id bigint, embedding array<double>, keys array<bigint>",
        QUERIES_PER_CHUNK * dimensions,
    )
    entries, probes = _tile_cells(entries, materialize(probes), 2 * rows_per_cell)
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    tile_cols = ("cell", "across", "down")
    entries, probes = (
        df.repartition(num_partitions, *tile_cols) for df in (entries, probes)
    )
    cogrouped = entries.groupBy(*tile_cols).cogroup(probes.groupBy(*tile_cols))
    partial_results = cogrouped.applyInArrow(
        lambda left, right: _rerank(left, right, k), PARTIAL_RESULT_SCHEMA
    )
    return _merged(partial_results, k)


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    sample_queries: int = 1024,
) -> float:
    """Return the recall@k of ``results``, measured on a bounded sample of the queries."""
    vectors, queries, _ = _prepare_inputs(vectors, queries)
    # Use a different sample from the one the index was calibrated on.
    sample = bounded_sample(queries, bitwise_not("vec_id"), sample_queries).toArrow()
    ground_truth = _brute_force_neighbors(sample, vectors, k)
    hits = ground_truth.join(
        results.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _prepare_inputs(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    vectors, queries, length = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        F.size("embedding"),
    )
    dimensions = vectors.agg(mode(length, deterministic=True)).first()[0] or 0
    min_row = F.min(struct("embedding", "norm")).alias("row")
    vectors, queries = (
        df.filter(length == dimensions)
        .groupBy("vec_id")
        .agg(min_row)
        .select("vec_id", "row.*")
        for df in (vectors, queries)
    )
    return vectors, queries, dimensions


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    with_norm = df.select(col("vec_id").cast("bigint"), "embedding", norm.alias("norm"))
    return with_norm.filter(
        isnotnull("vec_id") & (col("norm") > 0) & (col("norm") < math.inf)
    )


def _to_float64_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _to_matrix(embeddings).astype(np.float64)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(embeddings)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embeddings), -1)
    )


def _fit_hash_tables(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    indexing: IndexConfig,
    total: int,
    max_norm: float,
) -> LshTables:
    """Calibrate the hash tables on sampled queries, using a full scan as the ground truth."""
    query_sample = (
        bounded_sample(queries, "vec_id", indexing.sample_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    ground_truth = vectors.join(
        broadcast(_brute_force_neighbors(query_sample, vectors, k)), "vec_id"
    ).toArrow()
    vector_sample = bounded_sample(vectors, "vec_id", indexing.sample_vectors).toArrow()
    query_points = to_query_points(_to_float64_matrix(query_sample["embedding"]))
    if not len(ground_truth):
        return LshTables.exhaustive(query_points.shape[1])
    return calibrate(
        query_points,
        to_index_points(_to_float64_matrix(ground_truth["embedding"]), max_norm),
        np.searchsorted(query_sample["vec_id"], ground_truth["query_id"]),
        to_index_points(_to_float64_matrix(vector_sample["embedding"]), max_norm),
        total=total,
        tables=indexing.tables,
        recall=indexing.recall,
    )


def _brute_force_neighbors(queries: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Return the exact neighbours of a small set of queries by scanning every vector."""
    if not len(queries):
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_float64_matrix(queries["embedding"])

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = chunk["vec_id"].to_numpy()
        vector_matrix = _to_float64_matrix(chunk["embedding"])
        top_k = [
            _best(*query, ids, vector_matrix, k)
            for query in zip(query_ids, query_matrix)
        ]
        return {"query_id": query_ids, "best": _to_list_array(top_k)}

    return _merged(
        map_chunks(
            vectors.select("vec_id", "embedding"), scan_chunk, PARTIAL_RESULT_SCHEMA
        ),
        k,
    )


def _build_index_entries(
    vectors: DataFrame, tables: LshTables, max_norm: float, k: int
) -> DataFrame:
    """Return ``(key, vec_id, embedding)`` per vector and hash table, plus the fallback bucket."""

    def hash_chunk(embeddings: pa.Array) -> Columns:
        keys = tables.keys(to_index_points(_to_float64_matrix(embeddings), max_norm))
        return {"keys": to_list_array(*flatten_matrix(keys))}

    with_keys = with_computed_columns(
        vectors, col("embedding"), hash_chunk, "keys array<bigint>"
    )
    entries = materialize(with_keys).select(
        explode("keys").alias("key"), "vec_id", "embedding"
    )
    fallback_vectors = vectors.orderBy(desc("norm"), "vec_id").limit(k + 1)
    return entries.union(
        fallback_vectors.select(lit(FALLBACK_BUCKET_KEY), "vec_id", "embedding")
    )


def _build_probes(queries: pa.RecordBatch, tables: LshTables, cells: int) -> Columns:
    """Return one row per query and cell, with the bucket keys to probe in that cell."""
    keys = tables.probe_keys(to_query_points(_to_float64_matrix(queries["embedding"])))
    keys = np.pad(keys, ((0, 0), (0, 1)), constant_values=FALLBACK_BUCKET_KEY)
    keys = np.take_along_axis(
        keys, np.fmod(keys, cells).argsort(axis=1, kind="stable"), axis=1
    )
    rows, columns = np.nonzero(np.diff(np.fmod(keys, cells), axis=1, prepend=cells))
    return {
        "cell": np.fmod(keys[rows, columns], cells),
        "query_id": queries["vec_id"].take(rows),
        "embedding": queries["embedding"].take(rows),
        "keys": to_list_array(
            keys.ravel(), np.append(rows * keys.shape[1] + columns, keys.size)
        ),
    }


def _tile_cells(
    entries: DataFrame, probes: DataFrame, rows_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of skewed cells, replicating each side across the other's salt values."""
    tagged = entries.select("cell", lit(True).alias("stored")).union(
        probes.select("cell", lit(False))
    )
    salt_counts = tagged.groupBy("cell").agg(
        ceil(count_if("stored") / rows_per_tile).alias("across"),
        ceil(count_if(~col("stored")) / rows_per_tile).alias("down"),
    )
    skewed_cells = materialize(salt_counts.filter(greatest("across", "down") > 1))

    def num_salts(salt_col: str) -> Column:
        return greatest(salt_col, lit(1))

    def add_salt(
        df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        joined = df.join(skewed_cells, "cell", "left")
        salted = joined.withColumn(
            salt_col, pmod(xxhash64(id_col), num_salts(salt_col))
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), num_salts(other_salt_col) - 1))
        )

    return add_salt(entries, "vec_id", "across", "down"), add_salt(
        probes, "query_id", "down", "across"
    )


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the vectors in the buckets it probes."""
    probes = probes.slice(0, len(probes) if len(entries) else 0)
    top_k = []
    if len(probes):
        entries = entries.sort_by("key")
        keys = entries["key"].to_numpy()
        vector_matrix = _to_matrix(entries["embedding"])
        ids, first_rows, inverse = np.unique(
            entries["vec_id"], return_index=True, return_inverse=True
        )
        query_matrix = _to_float64_matrix(probes["embedding"])
        # A vector may appear in several hash tables, and the query itself may be a top match.
        shortlist_size = (k + 1) * np.bincount(inverse).max()
        shortlists = _iter_shortlists(
            query_matrix,
            probes["keys"].combine_chunks(),
            vector_matrix,
            keys,
            shortlist_size,
        )
        for query_id, query, rows in zip(
            probes["query_id"].to_numpy(), query_matrix, shortlists
        ):
            candidates = np.unique(inverse[rows])
            top_k.append(
                _best(
                    query_id,
                    query,
                    ids[candidates],
                    vector_matrix[first_rows[candidates]].astype(np.float64),
                    k,
                )
            )
    return pa.table({"query_id": probes["query_id"], "best": _to_list_array(top_k)})


def _iter_shortlists(
    query_matrix: np.ndarray,
    probe_keys: pa.ListArray,
    vector_matrix: np.ndarray,
    keys: np.ndarray,
    count: int,
) -> Iterator[np.ndarray]:
    """Yield, for each query, the rows in its probed buckets that could rank in the top ``count``.

    A row is pruned only if its estimated score misses the cutoff by more than the rounding error.
    """
    flat_keys, offsets = flatten_list_array(probe_keys)
    bucket_starts = np.searchsorted(keys, flat_keys)
    bucket_sizes = np.searchsorted(keys, flat_keys, "right") - bucket_starts
    score_offsets = lengths_to_offsets(bucket_sizes)[offsets]
    error_bounds = _rounding_error_bounds(query_matrix, vector_matrix)
    for start, end in pairwise(run_offsets(score_offsets[:-1] // SCORES_PER_CHUNK)):
        chunk = slice(offsets[start], offsets[end])
        query_indices = offsets_to_row_indices(offsets[start : end + 1])
        scores = _estimate_scores(
            query_matrix[start:end],
            query_indices,
            vector_matrix,
            bucket_starts[chunk],
            bucket_sizes[chunk],
        )
        for i in range(start, end):
            probe_slice = slice(offsets[i], offsets[i + 1])
            rows = concat_ranges(bucket_starts[probe_slice], bucket_sizes[probe_slice])
            estimates = scores[: len(rows)]
            scores = scores[len(rows) :]
            if len(rows) > count and error_bounds[i] < math.inf:
                rows = rows[
                    estimates
                    >= np.partition(estimates, -count)[-count] - error_bounds[i]
                ]
            yield rows
        del estimates, scores


def _estimate_scores(
    query_matrix: np.ndarray,
    query_indices: np.ndarray,
    vector_matrix: np.ndarray,
    bucket_starts: np.ndarray,
    bucket_sizes: np.ndarray,
) -> np.ndarray:
    """Score the rows in each probed bucket, using one matrix product per bucket."""
    offsets = lengths_to_offsets(bucket_sizes)
    non_empty = np.flatnonzero(bucket_sizes)
    scores = np.empty(offsets[-1])
    by_bucket = non_empty[bucket_starts[non_empty].argsort()]
    for start, end in pairwise(run_offsets(bucket_starts[by_bucket])):
        probes = by_bucket[start:end]
        first_row = bucket_starts[probes[0]]
        size = bucket_sizes[probes[0]]
        positions = offsets[probes, None] + np.arange(size)
        scores[positions] = (
            query_matrix[query_indices[probes]]
            @ vector_matrix[first_row : first_row + size].T
        )
    return scores


def _rounding_error_bounds(
    query_matrix: np.ndarray, vector_matrix: np.ndarray
) -> np.ndarray:
    """Bound, per query, how much summation order can change the difference between two scores.

    The bound is infinite if a score could overflow.
    """
    max_sums = np.abs(query_matrix).sum(axis=1) * max(
        float(vector_matrix.max()), -float(vector_matrix.min())
    )
    float_info = np.finfo(np.float64)
    return 4 * vector_matrix.shape[1] * max_sums * float_info.eps + float_info.tiny


def _best(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negated scores and ids of the top ``k`` candidates, excluding the query itself."""
    # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie.
    neg_scores = 0.0 - np.einsum("ij,j->i", vectors, query)
    cutoff = np.partition(neg_scores, k)[k] if len(ids) > k else math.inf
    candidates = np.flatnonzero((neg_scores <= cutoff) & (ids != query_id))
    top_k = candidates[np.lexsort((ids[candidates], neg_scores[candidates]))[:k]]
    return neg_scores[top_k], ids[top_k]


def _to_list_array(best: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    neg_scores, ids = map(
        np.concatenate, zip((np.empty(0), np.empty(0, np.int64)), *best)
    )
    rows = offsets_to_row_indices(
        lengths_to_offsets([len(scores) for scores, _ in best])
    )
    return to_struct_list_array(rows, len(best), negated=neg_scores, vec_id=ids)


def _merged(results: DataFrame, k: int) -> DataFrame:
    """Merge and rank each query's per-task top ``k``, deduplicating matches across hash tables.

    The aggregation runs in two stages so groups stay small even if a query was sent to every task.
    """
    sorted_matches = sort_array(flatten(collect_list("best"))).alias("all")
    deduplicated = F.filter("all", lambda x, i: ~x.eqNullSafe(get("all", i - 1)))
    results = results.withColumn("branch", pmod(xxhash64("best"), lit(MERGE_FAN_IN)))
    for group_cols in (["query_id", "branch"], ["query_id"]):
        results = (
            results.groupBy(group_cols)
            .agg(sorted_matches)
            .withColumn("best", F.slice(deduplicated, 1, k))
        )
    return results.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0.0 - col("col.negated")).alias("score"),
    )
