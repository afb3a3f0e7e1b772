"""Personalized item recommendations based on each user's category affinity.

An item's score is the probability that the user's next new item is in its category, multiplied by
its share of that category's popularity. Items are ranked by popularity within groups (the ``shelf``
column): one per category plus a global group. Candidates come only from the top ranks of the groups
a user has interacted with, so cost scales with the number of interactions rather than with users
times items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from tillstream.functions.events import has
from tillstream.functions.time import utc_date
from tillstream.operators.joins import salted_lookup_join
from tillstream.operators.ranking import top_n
from tillstream.operators.timeline import Timeline, count_before, sum_overall
from tillstream.plans.lineage import materialize, materialize_with_metrics
from tillstream.plans.skew import get_shuffle_partitions

# Outside the range of category IDs, so it cannot collide with one.
GLOBAL_GROUP_ID = 2**32
# Weight of the global popularity prior, expressed as a number of user interactions.
PRIOR_INTERACTIONS = 10
RANKS_PER_ROW = 10_000


def recommend_items(history: DataFrame, count: int = 10) -> DataFrame:
    """Return ``(user_id, rn, item_id, score)`` for each user's top ``count`` unseen items.

    Candidates are items that only other users have interacted with. A user gets fewer than
    ``count`` only if there are not enough such items.
    """
    interactions = materialize(
        history.filter(has("user_id", "item_id", "ts"))
        .groupBy("user_id", "item_id")
        .agg(
            F.max("category_id").alias("category_id"),
            utc_date(F.min("ts")).alias("day"),
        )
    )
    candidate_ranges = materialize(_compute_candidate_ranges(interactions, count))
    candidate_ranks = candidate_ranges.withColumn(
        "place", explode(sequence("first_place", "last_place"))
    )
    affinity = col("touches") * col("category_share") + PRIOR_INTERACTIONS * col(
        "shop_share"
    )
    candidates = salted_lookup_join(
        candidate_ranks, _rank_items_by_group(interactions), ["shelf", "place"]
    ).select(
        "user_id",
        "item_id",
        (affinity / (col("all_touches") + PRIOR_INTERACTIONS)).alias("score"),
    )
    unseen_items = (
        candidates.unionByName(
            interactions.select("user_id", "item_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"), bool_and(has("score")).alias("is_new"))
        .filter("is_new")
    )
    top_items = top_n(unseen_items, ["user_id"], "item_id", count, by="score")
    return top_items.select("user_id", "rn", "item_id", "score")


def _explode_item_groups(df: DataFrame) -> DataFrame:
    group_ids = array(lit(GLOBAL_GROUP_ID), col("category_id").cast("bigint"))
    return df.withColumn("shelf", explode(group_ids)).filter(has("shelf"))


def _rank_items_by_group(interactions: DataFrame) -> DataFrame:
    """Compute each item's zero-based rank (``place``) per group and its popularity shares."""
    # Summing the square roots of daily counts favors steady interest over a one-day promotion.
    popularity = F.round(F.pow(F.sum(sqrt("users")), 2)).cast("bigint")
    primary_category = F.max(struct("users", "category_id"))["category_id"]
    items, metrics = materialize_with_metrics(
        interactions.groupBy("item_id", "category_id", "day")
        .agg(F.count("*").alias("users"))
        .groupBy("item_id")
        .agg(popularity.alias("popularity"), primary_category.alias("category_id")),
        total=F.sum("popularity"),
    )
    item_groups = _explode_item_groups(items).withColumn(
        "minus_popularity", -col("popularity")
    )
    ranked = Timeline(item_groups, ["shelf"], ["minus_popularity", "item_id"]).scan(
        place=count_before(), shelf_popularity=sum_overall(col("popularity"))
    )
    group_share = col("popularity") / col("shelf_popularity")
    return materialize(
        ranked.select(
            "shelf",
            "place",
            "item_id",
            when(col("shelf") == GLOBAL_GROUP_ID, 0)
            .otherwise(group_share)
            .alias("category_share"),
            (col("popularity") / (metrics["total"] or 1)).alias("shop_share"),
        )
    )


def _compute_candidate_ranges(interactions: DataFrame, count: int) -> DataFrame:
    """Compute rank ranges per user and group that are wide enough for ``count`` unseen items."""
    group_counts = (
        _explode_item_groups(interactions)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("touches"))
    )
    max_rank = col("touches") + count - 1
    range_start = explode(sequence(lit(0), max_rank, lit(RANKS_PER_ROW)))
    return (
        group_counts.withColumn(
            "all_touches", F.max("touches").over(Window.partitionBy("user_id"))
        )
        .withColumn("first_place", range_start)
        .withColumn(
            "last_place", least(col("first_place") + RANKS_PER_ROW - 1, max_rank)
        )
        .repartition(
            get_shuffle_partitions(interactions.sparkSession), "user_id", "first_place"
        )
    )
