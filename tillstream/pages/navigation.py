"""Page transitions and PageRank scores derived from visitor navigation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, unhex, when

from tillstream.functions.events import has
from tillstream.functions.time import MINUTE, shift_timestamp
from tillstream.operators.graphs import page_rank
from tillstream.operators.joins import salted_lookup_join
from tillstream.operators.timeline import Timeline
from tillstream.pages.rankings import hits
from tillstream.plans.lineage import materialize

MAX_TRANSITION_GAP = 30 * MINUTE


def compute_page_transitions(
    requests: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Count ``from_url`` to ``to_url`` transitions and their share of all leaving ``from_url``.

    A transition is two consecutive page hits from the same IP address, at most ``max_gap`` apart.
    Stylesheets and scripts are excluded.
    """
    return _with_transition_shares(_count_incoming_hits(requests, max_gap))


def compute_page_importance(
    requests: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every page in the transition graph."""
    incoming_hits = _count_incoming_hits(requests, max_gap)
    pages = incoming_hits.select(
        col("to_url").alias("url"), _url_node_id("to_url").alias("node")
    ).distinct()
    edges = _with_transition_shares(incoming_hits).select(
        _url_node_id("from_url").alias("node"),
        _url_node_id("to_url").alias("target"),
        col("step_share").alias("share"),
    )
    return pages.join(page_rank(pages.select("node"), edges, damping), "node").drop(
        "node"
    )


def _count_incoming_hits(requests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Count hits by ``to_url`` and ``from_url``, which is null if no hit is within ``max_gap``."""
    page_hits = (
        hits(requests, assets=False).filter(has("ip")).select("ip", "ts", "seq", "url")
    )
    from_url = when(col("ts") <= shift_timestamp("lag_1.ts", max_gap), col("lag_1.url"))
    return materialize(
        Timeline(page_hits, ["ip"])
        .lag(["ts", "url"])
        .groupBy(from_url.alias("from_url"), col("url").alias("to_url"))
        .agg(count("*").alias("cnt"))
    )


def _with_transition_shares(incoming_hits: DataFrame) -> DataFrame:
    transitions = incoming_hits.filter(has("from_url"))
    outgoing_totals = transitions.groupBy("from_url").agg(F.sum("cnt").alias("leaving"))
    share = col("cnt") / col("leaving")
    return salted_lookup_join(transitions, outgoing_totals, ["from_url"]).select(
        *transitions.columns, share.alias("step_share")
    )


def _url_node_id(url_col: str) -> Column:
    """Hash a URL to a 16-byte node ID, since URLs can be thousands of characters long."""
    return unhex(md5(url_col))
