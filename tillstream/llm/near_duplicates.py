"""Near-duplicate detection with HyperMinHash, verifying every match on the full shingle sets.

1. Link documents with identical shingle sets and keep one representative for the later steps.
2. Group documents that share an LSH band, using the smallest ID as the group's leader.
3. Prune documents with too many unique shingles to match any other. This removes, in linear time,
   the large false-positive groups caused by boilerplate or templated text.
4. Split each group into blocks of bounded size and search for edges within each block.
5. If a multi-block group is still disconnected, compare the documents outside its largest component
   with all others, two blocks per task. Group sizes are not capped, and no task emits more edges
   than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillstream.llm import hyperminhash
from tillstream.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    flatten_list_array,
    to_list_array,
    flatten_matrix,
)
from tillstream.llm.batches import (
    Columns,
    hint_shuffle_hash,
    map_batches,
    sanitize_text,
    with_computed_columns,
)
from tillstream.llm.similar_sets import (
    Candidate,
    SimilarityConfig,
    build_shingle_sets,
    find_spanning_edges,
)
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.lineage import materialize, stores_result
from tillstream.plans.skew import get_shuffle_partitions

# Added to each document's shingle count, so that block weight bounds both memory and pair count.
DOCUMENT_WEIGHT = 2048
BLOCK_WEIGHT = 256 * DOCUMENT_WEIGHT
TILE_KEYS = ("leader", "low_block", "high_block")


@stores_result
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    miss_probability: float = 1e-6,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster documents by ``text`` and return ``(doc_id, n_shingles, component_id, kept)`` per ID.

    ``component_id`` is the smallest ID in a connected component of similar documents, and only that
    document is marked ``kept``. ``miss_probability`` is the probability that a pair exactly at the
    similarity threshold shares no LSH band; more similar pairs are missed far less often.

    Text that is null or contains no words has no shingles and never matches. Rows with a null ID
    are excluded. Rows with the same ID are treated as one document, with the edges of all its texts.
    """
    texts = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    band_width = hyperminhash.choose_band_width(
        similarity.percent / 100, miss_probability
    )
    signature_fn = partial(
        _compute_signatures,
        shingle_words=similarity.shingle_words,
        band_width=band_width,
    )
    schema = "n_shingles bigint, fingerprint binary, bands array<bigint>"
    signatures = materialize(
        with_computed_columns(texts, col("text"), signature_fn, schema).drop("text")
    )
    exact_edges, unique_docs = _collapse_exact_duplicates(
        signatures.filter(col("n_shingles") > 0)
    )
    groups = materialize(_group_by_band(unique_docs))
    candidate_texts = texts.join(hint_shuffle_hash(groups), "doc_id", "left_semi")
    sets = materialize(_compute_shingles_and_sketches(candidate_texts, similarity))

    members = materialize(
        _select_candidate_members(groups, sets, similarity, block_weight)
    )
    edges = _links_in_tiles(_assign_within_blocks(members), sets, similarity)
    components = connected_components(edges.union(exact_edges))
    multi_block = members.filter(col("blocks") > 1)
    if not multi_block.isEmpty():
        assignments = _assign_across_blocks(
            materialize(_with_component_id(multi_block, components)), block_weight
        )
        edges = _links_in_tiles(materialize(assignments), sets, similarity)
        components = connected_components(edges.union(components))

    shingle_counts = signatures.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return _with_component_id(shingle_counts, components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("component") == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from :func:`near_duplicate_classes`, preserving all columns.

    Among rows with the same ID, the one whose text sorts first is kept. All rows with a null ID are
    kept.
    """
    kept_ids = near_duplicate_classes(docs, similarity).filter("kept").select("doc_id")
    rows = docs.filter(isnotnull("doc_id")).select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    first_per_id = rows.withColumn("place", row_number).filter(col("place") == 1)
    deduplicated = first_per_id.join(kept_ids, "doc_id", "left_semi").select("row.*")
    return deduplicated.union(docs.filter(isnull("doc_id")))


def _compute_signatures(
    texts: pa.Array, shingle_words: int, band_width: int
) -> Columns:
    hashes, offsets = build_shingle_sets(texts, shingle_words)
    bands = hyperminhash.compute_band_keys(
        hyperminhash.sketch(hashes, offsets), band_width
    )
    return {
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ],
        "bands": to_list_array(*flatten_matrix(bands)),
    }


def _compute_shingles_and_sketches(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_batch(chunk: pa.Array) -> Columns:
        hashes, offsets = build_shingle_sets(chunk, similarity.shingle_words)
        return {
            "registers": to_binary_array(
                *flatten_matrix(hyperminhash.sketch(hashes, offsets))
            ),
            "shingles": to_list_array(hashes.view(np.int64), offsets),
        }

    schema = "registers binary, shingles array<bigint>"
    return with_computed_columns(texts, col("text"), compute_batch, schema).drop("text")


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by shingle set fingerprint, using the smallest ID as the representative.

    Return the edges from each representative to its duplicates, and the representatives' bands.
    """
    unique_sets = materialize(
        signatures.groupBy("fingerprint").agg(
            F.min("doc_id").alias("leader"),
            F.count("*").alias("holders"),
            first("bands").alias("bands"),
        )
    )
    duplicates = salted_lookup_join(
        signatures.drop("bands"),
        unique_sets.filter(col("holders") > 1),
        ["fingerprint"],
    )
    return duplicates.select("leader", "doc_id"), unique_sets.selectExpr(
        "leader AS doc_id", "bands"
    )


def _group_by_band(unique_docs: DataFrame) -> DataFrame:
    """Return ``(leader, doc_id)`` for documents sharing a band; ``leader`` is their smallest ID."""
    doc_bands = unique_docs.select("doc_id", explode("bands").alias("band"))
    band_stats = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_bands = band_stats.filter(col("n") > 1)
    return (
        salted_lookup_join(doc_bands, shared_bands, ["band"])
        .select("leader", "doc_id")
        .distinct()
    )


def _select_candidate_members(
    groups: DataFrame, sets: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return documents that could match another in their group, with the group's block count."""
    members = materialize(
        groups.join(_filter_linkable_sets(sets, similarity), "doc_id")
    )
    group_stats = members.groupBy("leader").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.min("size").alias("smallest"),
    )
    candidates = salted_lookup_join(members, group_stats, ["leader"]).filter(
        "largest_partner >= smallest"
    )
    return candidates.select("leader", "doc_id", "weight", "blocks")


def _filter_linkable_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, weight, size, largest_partner)`` for sets that could reach the threshold.

    A shingle unique to one set adds to every union but to no intersection, which bounds the set's
    Jaccard similarity. It also bounds the size of any matching set (``largest_partner``).
    """
    with_size = sets.withColumn("size", size("shingles"))
    doc_shingles = with_size.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    unique_counts = (
        doc_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter(col("n") == 1)
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("private"))
    )
    set_stats = (
        with_size.groupBy("doc_id", "size")
        .count()
        .join(unique_counts, ["doc_id", "size"], "left")
    )
    # Texts with the same ID and size are aggregated. Using their average is safe because at least
    # one of them has no more unique shingles than that.
    avg_unique = coalesce("private", lit(0)) / col("count")
    max_union_size = floor(100 * (col("size") - avg_unique) / similarity.percent)
    linkable = set_stats.filter(max_union_size >= col("size"))
    return linkable.groupBy("doc_id").agg(
        (F.sum("size") + DOCUMENT_WEIGHT).alias("weight"),
        F.min("size").alias("size"),
        F.max(ceil(max_union_size - avg_unique)).alias("largest_partner"),
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _assign_block(count: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), count)


def _assign_within_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block, and replicate the leader to all blocks to connect them."""
    member_blocks = members.select(
        "leader", "doc_id", _assign_block(col("blocks")).alias("block"), "blocks"
    )
    leader_blocks = (
        member_blocks.filter(col("blocks") > 1)
        .withColumn("doc_id", col("leader"))
        .distinct()
    )
    assignments = member_blocks.union(leader_blocks).drop("blocks")
    return assignments.withColumns(
        {"component": col("doc_id"), "other_block": col("block")}
    )


def _assign_across_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair each block outside a group's largest component with itself and every other block."""
    component_weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / block_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    is_main = col("component") == col("main")
    block = when(is_main, n_outer + _assign_block(n_inner)).otherwise(
        _assign_block(n_outer)
    )
    n_paired_blocks = when(is_main, n_outer).otherwise(n_outer + n_inner)
    return salted_lookup_join(members, layouts.filter(n_outer > 0), ["leader"]).select(
        "leader",
        "doc_id",
        "component",
        block.alias("block"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("other_block"),
    )


def _links_in_tiles(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges ``(a, b)`` found in each tile (one block of a group, or a pair of blocks).

    ``seats`` holds the block assignments of each document.
    """
    tiles = salted_lookup_join(hint_shuffle_hash(seats), sets, ["doc_id"]).withColumns(
        {
            "low_block": least("block", "other_block"),
            "high_block": greatest("block", "other_block"),
        }
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edges = []
        for (_, low, high), tile_rows in groupby(
            _iter_candidates(batches), key=itemgetter(0)
        ):
            candidates = [candidate for _, candidate in tile_rows]
            edges += find_spanning_edges(
                candidates, similarity, across_blocks=low != high
            )
        yield dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T))

    # An explicit partition count stops AQE from coalescing by size, a poor proxy for a tile's cost.
    partitioned = tiles.repartition(
        get_shuffle_partitions(seats.sparkSession), *TILE_KEYS
    )
    return map_batches(
        partitioned.sortWithinPartitions(*TILE_KEYS, "doc_id"),
        find_edges,
        "a bigint, b bigint",
    )


def _iter_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Candidate]]:
    for batch in batches:
        registers = (
            get_byte_buffers(batch["registers"])[0]
            .view(np.uint16)
            .reshape(len(batch), -1)
        )
        shingles, offsets = flatten_list_array(batch["shingles"])
        sets = np.split(shingles.to_numpy().view(np.uint64), offsets[1:-1])
        components = batch["component"].to_numpy()
        blocks = batch["block"].to_numpy()
        tile_keys = zip(*(batch[name].to_pylist() for name in TILE_KEYS))
        yield from zip(tile_keys, map(Candidate, components, blocks, registers, sets))
