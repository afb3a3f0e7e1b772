"""Click fraud scoring, to detect fraudulent users who stay under the daily cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_utc_timestamp,
    greatest,
    lit,
    log,
    log1p,
    unix_micros,
    when,
)

from tillstream.ads.cap import DEFAULT_CAP
from tillstream.functions.events import has
from tillstream.functions.time import SECOND, to_micros, utc_hour
from tillstream.operators.classifier import with_predicted_probability
from tillstream.operators.timeline import Timeline
from tillstream.plans.lineage import materialize

SHORT_GAP_SECONDS = 600
# Consecutive gaps are regular if they differ by at most one second or this fraction of the later gap.
REGULAR_GAP_TOLERANCE = 0.1
NIGHT_END_HOUR = 6


def compute_fraud_scores(
    clicks: DataFrame, reviews: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return ``(user_id, is_fraud, held_out, score)`` for every user with a click.

    ``is_fraud`` is the user's review label, or null if labels are missing or conflict. Users whose
    ID is a multiple of ``hold_out_every`` form a holdout set for model evaluation: they are scored
    but excluded from training.
    """
    features = build_click_features(clicks)
    held_out = col("user_id") % hold_out_every == 0
    users = features.join(get_fraud_labels(reviews), "user_id", "left").withColumn(
        "held_out", held_out
    )
    users = materialize(users)
    training_set = users.filter(has("is_fraud") & ~col("held_out"))
    scored = with_predicted_probability(
        users, training_set, features.drop("user_id").columns, "is_fraud"
    )
    return scored.select("user_id", "is_fraud", "held_out", "score")


def get_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, is_fraud)``. The label is null unless all non-null review labels agree."""
    consensus_label = when(F.min("is_fraud") == F.max("is_fraud"), F.max("is_fraud"))
    return reviews.groupBy("user_id").agg(consensus_label.alias("is_fraud"))


def build_click_features(clicks: DataFrame, zone: str = DEFAULT_CAP.zone) -> DataFrame:
    """Build per-user features for bot detection.

    The features cover click volume, short and regular gaps between clicks, repeat clicks on the
    same ad, province changes and night-time activity.
    """
    user_clicks = clicks.filter(has("user_id")).select(
        "user_id", "ts", "seq", "ad_id", "province"
    )
    lagged = Timeline(user_clicks, ["user_id"]).lag(
        ["ts", "ad_id", "province"], depth=2
    )
    gap = _seconds_between("lag_1.ts", "ts")
    previous_gap = _seconds_between("lag_2.ts", "lag_1.ts")
    is_regular_gap = F.abs(gap - previous_gap) <= greatest(
        gap * REGULAR_GAP_TOLERANCE, lit(1)
    )

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return lagged.groupBy("user_id").agg(
        log(count("*")).alias("log_clicks"),
        log1p(count_if(is_regular_gap)).alias("log_even_gaps"),
        fraction_where(is_regular_gap).alias("even_share"),
        fraction_where(gap <= SHORT_GAP_SECONDS).alias("quick_share"),
        fraction_where(col("ad_id") == col("lag_1.ad_id")).alias("same_ad_share"),
        fraction_where(col("province") != col("lag_1.province")).alias("roaming_share"),
        fraction_where(utc_hour(from_utc_timestamp("ts", zone)) < NIGHT_END_HOUR).alias(
            "night_share"
        ),
    )


def _seconds_between(start_col: str, end_col: str) -> Column:
    return (unix_micros(end_col) - unix_micros(start_col)) / to_micros(SECOND)
