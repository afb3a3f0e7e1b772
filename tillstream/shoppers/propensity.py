"""Purchase propensity model: predicts which users will buy in the next few days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, exp, least, lit, log1p, unix_micros

from tillstream.functions.events import (
    has,
    is_cart,
    is_favorite,
    is_purchase,
    is_item_view,
)
from tillstream.functions.time import DAY, to_micros, shift_timestamp
from tillstream.operators.classifier import with_predicted_probability
from tillstream.plans.lineage import materialize
from tillstream.shoppers.holdout import TEST_DAYS, split_at, split_last_days

# Event age is capped at this value, which also limits the effect of clocks reset to 1970.
MAX_AGE_DAYS = 30
ACTIVITY_DECAY_DAYS = 3
# Smoothing shrinks rates toward zero, as if the user had this many additional views.
RATE_SMOOTHING = 15


def predict_purchase_scores(
    history: DataFrame, as_of: Column, horizon_days: int = TEST_DAYS
) -> DataFrame:
    """Predict each user's probability of buying in the ``horizon_days`` starting at ``as_of``.

    Returns ``(user_id, score)``. The model is trained with a cutoff ``horizon_days`` earlier, so
    that its labels are available in ``history``.
    """
    train_split = split_at(history, shift_timestamp(as_of, -horizon_days * DAY))
    train_df = materialize(
        _with_purchase_label(
            _build_features(train_split.history, train_split.cutoff), train_split.test
        )
    )
    features = _build_features(history, as_of)
    scored = with_predicted_probability(
        features, train_df, features.drop("user_id").columns, "bought"
    )
    return scored.select("user_id", "score")


def backtest(events: DataFrame, horizon_days: int = TEST_DAYS) -> DataFrame:
    """Hold out the last ``horizon_days`` and return each user's score and ``bought`` label."""
    holdout = split_last_days(events, horizon_days)
    return _with_purchase_label(
        predict_purchase_scores(holdout.history, holdout.cutoff, horizon_days),
        holdout.test,
    )


def _build_features(history: DataFrame, as_of: Column) -> DataFrame:
    age_days = least(
        (unix_micros(as_of) - unix_micros("ts")) / to_micros(DAY), lit(MAX_AGE_DAYS)
    )
    conditions = {
        "views": is_item_view(),
        "favs": is_favorite(),
        "carts": is_cart(),
        "buys": is_purchase(),
    }
    smoothed_count = count("*") + RATE_SMOOTHING
    by_user = history.filter(has("user_id")).groupBy("user_id")
    return by_user.agg(
        *[
            log1p(count_if(condition)).alias(f"log_{name}")
            for name, condition in conditions.items()
        ],
        (count_if(is_purchase()) / smoothed_count).alias("buy_rate"),
        (count_if(is_cart()) / smoothed_count).alias("cart_rate"),
        F.min(age_days).alias("idle_days"),
        log1p(F.max(age_days)).alias("log_tenure"),
        log1p(F.sum(exp(-age_days / ACTIVITY_DECAY_DAYS))).alias("log_recent_activity"),
    )


def _with_purchase_label(users: DataFrame, label_events: DataFrame) -> DataFrame:
    purchases = label_events.filter(is_purchase())
    buyers = purchases.select("user_id", lit(True).alias("bought")).distinct()
    return users.join(buyers, "user_id", "left").fillna(False, "bought")
