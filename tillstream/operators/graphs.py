"""Iterative graph algorithms built from joins and aggregations.

Each algorithm runs to convergence and salts its joins on high-degree nodes. State is materialized
to shared storage after every iteration and deleted once no later iteration reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.lineage import (
    materialize,
    materialize_with_metrics,
    release,
    stores_result,
)
from tillstream.plans.skew import KeySlices

# The steps of one iteration share a single shuffle of the edges and a single write of the state.
STEPS_PER_ITERATION = 4
# Most searches converge before shortcut edges would be worth the cost of building them.
PASSES_WITHOUT_SHORTCUTS = 8
# Cap path doubling, which might never terminate on a cycle.
MAX_SHORTCUT_DOUBLINGS = 30
# Prune dead-end branches up to this length so that they do not prevent shortcuts along a chain.
LEAF_PRUNING_ROUNDS = 3
# A search writes each iteration's updates to a separate table and compacts them at this count.
MAX_UNION_PARTS = 8
# Avoid writing many small files for a small graph, regardless of the shuffle partition count.
EDGES_PER_FILE = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node in their component, given undirected ``(a, b)`` edges.

    Returns ``(node, component)`` for every node except the smallest in each component. Alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and each iteration roughly halves a chain's length.
    """
    oriented_df = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    distinct_df = oriented_df.filter(col("high") != col("low")).distinct()
    state_df, metrics = materialize_with_metrics(distinct_df, edges=F.count("*"))
    while True:
        edges, previous_df = state_df.select("high", "low"), state_df
        # Reassigning the low endpoints does not change which high endpoints are hot keys.
        low_slices, high_slices = (
            KeySlices(edges, [end], count=metrics["edges"]) for end in ("low", "high")
        )
        large_star_df = salted_lookup_join(
            edges, _find_min_neighbors(edges, "low"), ["low"], "left", low_slices
        ).select(
            "high",
            coalesce("lowest", "low").alias("low"),
            isnotnull("lowest").alias("moved"),
        )
        is_min_neighbor = col("low") == col("lowest")
        joined_df = salted_lookup_join(
            large_star_df,
            _find_min_neighbors(large_star_df, "high"),
            ["high"],
            slices=high_slices,
        )
        small_star_df = joined_df.groupBy(
            when(is_min_neighbor, col("high")).otherwise(col("low")).alias("high"),
            col("lowest").alias("low"),
        ).agg(F.max(col("moved") | ~is_min_neighbor).alias("moved"))
        small_star_df = small_star_df.coalesce(1 + metrics["edges"] // EDGES_PER_FILE)
        state_df, metrics = materialize_with_metrics(
            small_star_df, edges=F.count("*"), moved=F.max("moved")
        )
        release(previous_df)
        if not metrics["moved"]:
            return state_df.drop("moved").toDF("node", "component")


def _find_min_neighbors(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("high").alias(name)).agg(F.min("low").alias("lowest"))


@stores_result
def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, distance, source)`` with the nearest source of every reachable node.

    ``edges`` has undirected ``(a, b, length)`` rows, and ``sources`` has ``(node, source)`` rows.
    Ties are broken by the smallest ``source``. Each iteration expands only the nodes that the
    previous one improved, and writes only the nodes that it improves. In a long search, it also
    adds shortcut edges by path doubling along chains whose only branches are short dead ends, so
    such a chain takes a logarithmic number of iterations.
    """
    a = col("a")
    b = col("b")
    length = col("length")
    zero = lit(0)
    # Zero-length self-loops carry the paths found in one step over to the next.
    stacked_arcs = stack(lit(4), a, b, length, b, a, length, a, a, zero, b, b, zero)
    arcs_df = materialize(
        edges.select(stacked_arcs.alias("node", "target", "length")).distinct()
    )
    slices = KeySlices(arcs_df, ["node"])
    shortcuts = _iter_chain_shortcuts(arcs_df.filter(length > 0))
    initial_path = struct(lit(0).cast("bigint").alias("distance"), "source")
    path_dfs = [
        materialize(sources.groupBy("node").agg(F.min(initial_path).alias("path")))
    ]
    shortest_path = F.min(
        col("path").withField("distance", col("path.distance") + length)
    )
    for iteration in count(1):
        frontier_df = path_dfs[-1]
        for _ in range(STEPS_PER_ITERATION):
            expanded_df = salted_lookup_join(
                arcs_df, frontier_df, ["node"], slices=slices
            )
            frontier_df = expanded_df.groupBy(col("target").alias("node")).agg(
                shortest_path.alias("path")
            )
        known_paths_df = reduce(DataFrame.union, path_dfs).toDF(
            "known_node", "known_path"
        )
        not_improved = (col("node") == col("known_node")) & (
            col("known_path") <= col("path")
        )
        improved_df = materialize(
            frontier_df.join(known_paths_df, not_improved, "left_anti")
        )
        if improved_df.isEmpty():
            return _merge_shortest_paths(path_dfs).select("node", "path.*")
        if len(path_dfs) == MAX_UNION_PARTS:
            stale_dfs = path_dfs
            path_dfs = [materialize(_merge_shortest_paths(path_dfs))]
            release(*stale_dfs)
        path_dfs.append(improved_df)
        if (
            iteration >= PASSES_WITHOUT_SHORTCUTS
            and (shortcuts_df := next(shortcuts, None)) is not None
        ):
            arcs_df = arcs_df.union(shortcuts_df)


def _merge_shortest_paths(path_dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, path_dfs)
        .groupBy("node")
        .agg(F.min("path").alias("path"))
    )


def _iter_chain_shortcuts(arcs_df: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts spanning 2, 4, 8, ... arcs through nodes of degree 2 after leaf pruning."""
    for _ in range(LEAF_PRUNING_ROUNDS):
        leaves_df = (
            arcs_df.groupBy("node").count().filter(col("count") == 1).select("node")
        )
        non_leaf_arcs_df = salted_lookup_join(arcs_df, leaves_df, ["node"], "left_anti")
        arcs_df = materialize(
            salted_lookup_join(
                non_leaf_arcs_df, leaves_df.toDF("target"), ["target"], "left_anti"
            )
        )
    chain_nodes_df = arcs_df.groupBy("node").count().filter(col("count") == 2)
    walks_df = salted_lookup_join(
        arcs_df, chain_nodes_df, ["node"], "left_semi"
    ).withColumns({"second": col("target"), "last_but_one": col("node")})
    for _ in range(MAX_SHORTCUT_DOUBLINGS):
        next_walks_df = walks_df.select(
            col("node").alias("target"), struct("*").alias("onward")
        )
        joined_df = salted_lookup_join(walks_df, next_walks_df, ["target"])
        doubled_df = joined_df.filter(
            col("onward.second") != col("last_but_one")
        ).select(
            "node",
            "onward.target",
            (col("length").cast("bigint") + col("onward.length")).alias("length"),
            "second",
            "onward.last_but_one",
        )
        walks_df = materialize(doubled_df)
        if walks_df.isEmpty():
            return
        yield walks_df.select("node", "target", "length")


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank, the stationary distribution of a random walk, as ``(node, score)`` rows.

    ``links`` has ``(node, target, share)`` rows whose shares sum to 1 per node. The walk follows a
    link with probability ``damping``; otherwise, or at a dangling node, it teleports to a random
    node. Iteration stops when the total absolute change in scores is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and less than 1, got {damping}")
    links = materialize(links)
    is_self_loop = col("node") == col("target")
    outlink_stats_df = links.groupBy("node").agg(
        lit(1.0).alias("has_links"),
        F.sum(when(is_self_loop, col("share"))).alias("loop"),
    )
    nodes, metrics = materialize_with_metrics(
        nodes.join(outlink_stats_df, "node", "left").fillna(0.0, ["has_links", "loop"]),
        nodes=F.count("*"),
        linking=avg("has_links"),
    )
    links = links.filter(~is_self_loop)
    slices = KeySlices(links, ["node"])
    node_count = metrics["nodes"]
    non_dangling_mass = metrics["linking"]
    scores_df = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    # Self-loops would converge slowly, so sum their contribution as a geometric series.
    score_agg = (F.sum("score") / (1 - damping * F.sum("loop"))).alias("score")
    passthrough_aggs = [
        F.sum(name).alias(name) for name in ("has_links", "loop", "old")
    ]
    materialized_dfs = []
    while node_count:
        # The teleport term is fixed within an iteration. Normalizing afterwards gives the same limit.
        teleport_score = (1 - damping * non_dangling_mass) / node_count
        teleport_df = scores_df.withColumns(
            {"old": col("score"), "score": lit(teleport_score)}
        )
        for _ in range(STEPS_PER_ITERATION):
            link_contribs_df = salted_lookup_join(
                links, scores_df.select("node", "score"), ["node"], slices=slices
            ).select(
                col("target").alias("node"),
                (col("score") * col("share") * damping).alias("score"),
            )
            contribs_df = teleport_df.unionByName(
                link_contribs_df, allowMissingColumns=True
            )
            scores_df = contribs_df.groupBy("node").agg(score_agg, *passthrough_aggs)
        scores_df, metrics = materialize_with_metrics(
            scores_df,
            total=F.sum("score"),
            linking=F.sum(col("score") * col("has_links")),
            change=F.sum(F.abs(col("score") - col("old"))),
        )
        release(*materialized_dfs)
        materialized_dfs = [scores_df]
        scores_df = scores_df.withColumn("score", col("score") / metrics["total"])
        non_dangling_mass = metrics["linking"] / metrics["total"]
        if metrics["change"] < tolerance:
            break
    return scores_df.select("node", "score")
