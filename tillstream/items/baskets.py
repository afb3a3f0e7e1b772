"""Market basket analysis of items purchased by the same users.

Pair generation is quadratic in basket size, so a single bulk buyer would skew the job. Small
baskets are paired directly. In a large basket, only items shared with another large basket are
paired, in blocks distributed across tasks. Its other items can only contribute to pairs that also
occur in a small basket, so they are looked up for those pairs. The result is exact, and each
basket contributes to a pair at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillstream.functions.events import has, is_purchase
from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.lineage import materialize, materialize_with_metrics
from tillstream.plans.skew import get_shuffle_partitions

PAIR_KEYS = ("item_a", "item_b")


def find_co_purchased_pairs(
    events: DataFrame, min_buyers: int = 2, small_basket: int = 128
) -> DataFrame:
    """Return the item pairs co-purchased by at least ``min_buyers`` users, with their lift.

    Baskets of up to ``small_basket`` items count as small; this only affects performance.
    """
    if min_buyers < 2 or small_basket < 1:
        raise ValueError("min_buyers must be at least 2, and small_basket at least 1")
    purchase_events = events.filter(is_purchase() & has("user_id", "item_id"))
    purchases = materialize(purchase_events.select("user_id", "item_id").distinct())
    is_large = col("count") > small_basket
    basket_sizes, metrics = materialize_with_metrics(
        purchases.groupBy("user_id").count(), users=count("*"), bulk=count_if(is_large)
    )
    if metrics["bulk"]:
        small_df = salted_lookup_join(
            purchases, basket_sizes.filter(is_large), ["user_id"], "left_anti"
        )
        large_df = materialize(
            salted_lookup_join(
                purchases, basket_sizes.filter(is_large), ["user_id"], "left_semi"
            )
        )
        pair_counts = _add_large_basket_pairs(
            materialize(_count_small_basket_pairs(small_df)), large_df, small_basket
        )
    else:
        pair_counts = _count_small_basket_pairs(purchases)

    frequent_pairs = materialize(pair_counts.filter(col("both_buyers") >= min_buyers))
    buyer_counts = materialize(purchases.groupBy("item_id").count())
    joined = salted_lookup_join(
        frequent_pairs, buyer_counts.toDF("item_a", "buyers_a"), ["item_a"]
    )
    joined = salted_lookup_join(
        joined, buyer_counts.toDF("item_b", "buyers_b"), ["item_b"]
    )
    lift = col("both_buyers") / col("buyers_a") * metrics["users"] / col("buyers_b")
    return joined.select(
        *PAIR_KEYS, "both_buyers", "buyers_a", "buyers_b", lift.alias("lift")
    )


def _count_small_basket_pairs(purchases: DataFrame) -> DataFrame:
    items = sort_array(collect_list("item_id")).alias("items")
    subsequent_items = F.slice("items", col("index") + 2, size("items"))
    return (
        purchases.groupBy("user_id")
        .agg(items)
        .select("items", posexplode("items").alias("index", "item_a"))
        .select("item_a", explode(subsequent_items).alias("item_b"))
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("both_buyers"))
    )


def _add_large_basket_pairs(
    pair_counts: DataFrame, large_df: DataFrame, block_items: int
) -> DataFrame:
    """Add the pairs from large baskets to the pair counts of the small baskets."""
    only_buyer = when(count("*") == 1, F.min("user_id")).alias("only_buyer")
    exclusive_items = materialize(
        large_df.groupBy("item_id").agg(only_buyer).filter(has("only_buyer"))
    )
    shared_purchases = materialize(
        salted_lookup_join(large_df, exclusive_items, ["item_id"], "left_anti")
    )

    # If an item occurs in only one large basket, its pairs need to be looked up only in that basket.
    with_owners = salted_lookup_join(
        pair_counts, exclusive_items.toDF("item_a", "owner_a"), ["item_a"], "left"
    )
    with_owners = salted_lookup_join(
        with_owners, exclusive_items.toDF("item_b", "owner_b"), ["item_b"], "left"
    )
    candidates = with_owners.select(
        *PAIR_KEYS,
        coalesce("owner_a", "owner_b").alias("user_id"),
        when(has("owner_a"), col("item_b")).otherwise(col("item_a")).alias("item_id"),
    )
    matched = salted_lookup_join(
        candidates.filter(has("user_id")), large_df, ["user_id", "item_id"], "left_semi"
    )
    large_basket_pairs = matched.select(*PAIR_KEYS).union(
        _pairs_in_blocks(shared_purchases, block_items)
    )
    combined_df = pair_counts.union(
        large_basket_pairs.withColumn("both_buyers", lit(1))
    )
    return combined_df.groupBy(*PAIR_KEYS).agg(
        F.sum("both_buyers").alias("both_buyers")
    )


def _pairs_in_blocks(purchases: DataFrame, block_items: int) -> DataFrame:
    """Generate each pair once per basket by joining every item to each block of its basket."""
    block_counts = purchases.groupBy("user_id").agg(
        ceil(count("*") / block_items).alias("blocks")
    )
    num_partitions = get_shuffle_partitions(purchases.sparkSession)
    with_block_counts = salted_lookup_join(purchases, block_counts, ["user_id"])
    blocks = with_block_counts.groupBy(
        "user_id", pmod(xxhash64("item_id"), "blocks").alias("block")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated = with_block_counts.repartition(
        num_partitions, "user_id", "item_id"
    ).withColumn("block", block_ids)
    joined = replicated.repartition(num_partitions, "user_id", "block").join(
        blocks.agg(collect_list("item_id").alias("items")), ["user_id", "block"]
    )
    subsequent_items = F.filter("items", lambda item: item > col("item_id"))
    return joined.select("item_id", explode(subsequent_items)).toDF(*PAIR_KEYS)
