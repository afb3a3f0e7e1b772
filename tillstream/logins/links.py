"""Graph analysis of accounts linked by successful logins from a shared IP.

A gateway can serve millions of accounts, so the users of an IP are never joined pairwise. Each is
connected to a single representative node for that IP instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tillstream.functions.events import has, is_login_success
from tillstream.functions.time import floor_div
from tillstream.operators.graphs import connected_components, nearest_sources
from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.lineage import materialize

# One hop spans two edges: user -> IP -> user.
EDGES_PER_HOP = 2


def find_account_rings(logins: DataFrame) -> DataFrame:
    """Return each user's ring of linked accounts: its minimum user id, size and distinct IP count."""
    user_ips, ip_stats = _summarize_ip_usage(logins)
    shared_ip_edges = salted_lookup_join(
        user_ips, ip_stats.filter(col("users") > 1), ["ip"]
    )
    components = connected_components(
        shared_ip_edges.select("user_id", "first_user").toDF("a", "b")
    )
    # Attribute each IP to its lowest user id so that it is counted only once per ring.
    attributed_ips = ip_stats.select(
        col("first_user").alias("user_id"), lit(1).alias("ips")
    )
    users = materialize(
        user_ips.select("user_id", lit(0).alias("ips"))
        .union(attributed_ips)
        .groupBy("user_id")
        .agg(F.sum("ips").alias("ips"))
        .join(components.toDF("user_id", "ring_id"), "user_id", "left")
        .withColumn("ring_id", coalesce("ring_id", "user_id"))
    )
    ring_stats = users.groupBy("ring_id").agg(
        count("*").alias("ring_size"), F.sum("ips").alias("ring_ips")
    )
    return salted_lookup_join(users, ring_stats, ["ring_id"]).select(
        "user_id", *ring_stats.columns
    )


def compute_suspect_distances(suspects: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the nearest suspect and its distance in ``hops`` for each user reachable from one.

    ``suspects`` must have a ``user_id`` column. Ties are broken by the smallest suspect id.
    """
    user_ips, ip_stats = _summarize_ip_usage(logins)
    direct_edges = ip_stats.filter(col("users") == 2).select(
        _user_node("first_user"), _user_node("last_user"), lit(EDGES_PER_HOP)
    )
    hub_user_ips = salted_lookup_join(
        user_ips, ip_stats.filter(col("users") > 2), ["ip"], "left_semi"
    )
    hub_edges = hub_user_ips.select(
        _user_node("user_id"), _ip_node("ip"), lit(EDGES_PER_HOP // 2)
    )
    edges = direct_edges.union(hub_edges).toDF("a", "b", "length")
    sources = suspects.select(
        _user_node("user_id").alias("node"), col("user_id").alias("source")
    )
    return (
        nearest_sources(edges, sources)
        .filter(has("node.user_id"))
        .select(
            "node.user_id",
            floor_div(col("distance"), EDGES_PER_HOP).alias("hops"),
            col("source").alias("source_user_id"),
        )
    )


def _summarize_ip_usage(logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``(user_id, ip)`` pairs, and each IP's user count and min/max user id."""
    successes = logins.filter(is_login_success() & has("user_id") & (col("ip") != ""))
    user_ips = materialize(successes.select("user_id", "ip").distinct())
    ip_stats = user_ips.groupBy("ip").agg(
        count("*").alias("users"),
        F.min("user_id").alias("first_user"),
        F.max("user_id").alias("last_user"),
    )
    return user_ips, materialize(ip_stats)


def _user_node(col_name: str) -> Column:
    return struct(col(col_name).alias("user_id"), lit(None).cast("string").alias("ip"))


def _ip_node(col_name: str) -> Column:
    return struct(lit(None).cast("bigint").alias("user_id"), col(col_name).alias("ip"))
