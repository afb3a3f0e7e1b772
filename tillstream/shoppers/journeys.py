"""Purchase funnel, cart abandonment and cohort retention analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, struct, when

from tillstream.functions.events import has, is_cart, is_purchase, is_item_view
from tillstream.functions.time import DAY, utc_date
from tillstream.operators.funnels import compute_funnel
from tillstream.operators.patterns import match_followed_by

USER_ITEM_KEYS = ("user_id", "item_id")
CART_TIMEOUT = DAY


def compute_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the users at each step of the ordered view, cart, purchase funnel for each item."""
    steps = {"viewers": is_item_view(), "carters": is_cart(), "buyers": is_purchase()}
    valid_events = events.filter(has(*USER_ITEM_KEYS, "ts"))
    return compute_funnel(
        valid_events, USER_ITEM_KEYS, struct("ts", "seq"), steps, by="item_id"
    )


def cart_events(events: DataFrame) -> DataFrame:
    """Return the add-to-cart and purchase events with a non-null user, item and timestamp."""
    filtered = events.filter((is_cart() | is_purchase()) & has(*USER_ITEM_KEYS, "ts"))
    return filtered.select("seq", *USER_ITEM_KEYS, "behavior", "ts")


def compute_cart_outcomes(
    events: DataFrame, timeout: timedelta = CART_TIMEOUT
) -> DataFrame:
    """Classify each add-to-cart event as ``bought`` within ``timeout`` or ``abandoned``."""
    return match_followed_by(
        cart_events(events), USER_ITEM_KEYS, is_cart(), is_purchase(), timeout
    ).select(
        col("seq").alias("cart_seq"),
        *USER_ITEM_KEYS,
        col("ts").alias("cart_ts"),
        when(has("then_ts"), "bought").otherwise("abandoned").alias("status"),
        col("then_ts").alias("buy_ts"),
    )


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention, grouping users into cohorts by the date of their first item view."""
    views = events.filter(is_item_view() & has("user_id", "ts"))
    user_days = views.select("user_id", utc_date("ts").alias("day")).distinct()
    # Every user in a cohort is active on its first day, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        user_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_day",
            date_diff("day", "cohort_day").cast("bigint").alias("day_offset"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
