"""Sketches stay within their error bounds, and models beat their baselines on held-out data."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.building import frame, collect_sorted_rows
from tests.comparing import run_duckdb_sql
from tillstream.ads.fraud import compute_fraud_scores
from tillstream.ads.queries import click_fraud_model
from tillstream.items.heavy_hitters import find_heavy_hitters
from tillstream.logins.anomalies import compute_anomaly_scores
from tillstream.logins.queries import login_anomaly_scores
from tillstream.orders.waiting import estimate_pay_delay_quantiles
from tillstream.plain_sql import expand_uses_directives
from tillstream.shoppers.holdout import split_last_days
from tillstream.shoppers.propensity import backtest
from tillstream.shoppers.queries import (
    item_recommendations,
    purchase_propensity,
    shopper_segments,
)
from tillstream.shoppers.recommendations import recommend_items
from tillstream.shoppers.segments import segment_shoppers
from tillstream.sources.tables import SCHEMAS, read_table, table_path
from tillstream.traffic import queries as traffic


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write page views that exceed sketch capacity, with items near the heavy-hitter threshold."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    spark.range(400_000).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 7, pmod(xxhash64(id), 150000)) AS user_id",
        "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 10000 > 9960 THEN -2 ELSE id END AS item_id",
        "int(if(id < 3, 9, id % 4)) AS category_id",
        "'pv' AS behavior",
        "timestamp_seconds(array(0, 1, 7, 8)[int(id / 100000)] * 86400) AS ts",
    ).write.parquet(table_path(data_dir, "behavior_events"))
    return data_dir


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_duckdb_sql(data_dir, expand_uses_directives(sql)).to_pandas()


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positive = labels.astype(bool)
    u_statistic = (
        scores.rank()[positive].sum() - positive.sum() * (positive.sum() + 1) / 2
    )
    return u_statistic / (positive.sum() * (~positive).sum())


@pytest.mark.parametrize("tables", ["crowded", "odd_folder"])
def test_visitor_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    views = query_to_pandas(
        data_dir,
        """-- uses: hourly_views
        SELECT user_id, category_id, ts::DATE AS day, epoch(window_end) AS window_end
        FROM hourly_views WHERE user_id IS NOT NULL""",
    )
    hourly_counts = views.groupby("window_end").user_id.agg(["size", "nunique"])
    estimates = collect_sorted_rows(traffic.approx_hourly_visitors(spark, data_dir))
    assert [row[:2] for row in estimates] == list(hourly_counts["size"].items())
    assert all(
        is_within_tolerance(estimate, hourly_counts["nunique"][end])
        for end, _, estimate in estimates
    )

    audiences = views.groupby(["category_id", "day"]).user_id.agg(set)
    reach = collect_sorted_rows(traffic.approx_rolling_reach(spark, data_dir))
    assert [row[:2] for row in reach] == list(audiences.index)
    for category, day, daily, weekly in reach:
        week = [
            users
            for view_day, users in audiences[category].items()
            if 0 <= (day - view_day).days < 7
        ]
        assert is_within_tolerance(daily, len(week[-1])) and is_within_tolerance(
            weekly, len(set().union(*week))
        )


@pytest.mark.parametrize("tables", ["crowded", "odd_folder"])
def test_audience_overlap_error_is_within_six_percent_of_union(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    views = query_to_pandas(
        data_dir, "FROM behavior_events WHERE behavior = 'pv' AND user_id NOTNULL"
    )
    audiences = views.groupby("category_id").user_id.agg(set)
    pairs = collect_sorted_rows(traffic.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in pairs] == list(combinations(audiences.index, 2))
    for a, b, approx_union, approx_overlap in pairs:
        union = len(audiences[a] | audiences[b])
        overlap = len(audiences[a] & audiences[b])
        assert max(abs(approx_union - union), abs(approx_overlap - overlap)) <= max(
            0.06 * union, 3
        )
        assert 0 <= approx_overlap <= approx_union


def test_heavy_hitters_include_item_at_threshold_and_exclude_item_below_margin(
    spark, crowded
):
    heavy_hitters = collect_sorted_rows(
        find_heavy_hitters(read_table(spark, crowded, "behavior_events"))
    )
    assert [(item, views) for _, item, _, views in heavy_hitters] == [(-1, 100_000)] * 4
    assert all(abs(estimate - 500) <= 100 for _, _, estimate, _ in heavy_hitters)


@pytest.mark.parametrize("orders", [1, 7, 50_000])
def test_delay_quantiles_are_observed_values_within_rank_error(spark, orders):
    events = spark.range(orders).selectExpr(
        "id",
        "stack(2, 'create', timestamp_seconds(3), 'pay', timestamp_seconds(id))",
    )
    events = events.toDF("order_id", "event_type", "ts")
    [(window_end, paid_orders, *delays)] = collect_sorted_rows(
        estimate_pay_delay_quantiles(events)
    )
    assert (window_end, paid_orders) == (3_600, orders)
    for quantile, delay in zip((0.5, 0.9, 0.99), delays):
        rank = delay + 4
        assert rank.is_integer() and abs(rank - quantile * orders) <= 0.005 * orders + 1


def test_recommendations_beat_popularity_baseline(spark, sample):
    interactions = query_to_pandas(
        sample,
        """-- uses: behaviors
        SELECT DISTINCT user_id, item_id,
               ts::DATE < (SELECT max(ts)::DATE - 2 FROM behaviors) AS old
        FROM behaviors WHERE ts NOTNULL AND user_id NOTNULL AND item_id NOTNULL""",
    )
    history = interactions[interactions.old]
    holdout = interactions[~interactions.old]
    items_by_user = history.groupby("user_id").item_id.agg(set)
    holdout_pairs = set(zip(holdout.user_id, holdout.item_id))
    popular_items = (
        history.groupby("item_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (user, item)
        for user, seen_items in items_by_user.items()
        for item in [item for item in popular_items if item not in seen_items][:10]
    }

    result = (
        item_recommendations(spark, sample).toPandas().sort_values(["user_id", "rn"])
    )
    assert list(zip(result.user_id, result.rn)) == list(
        product(items_by_user.index, range(1, 11))
    )
    assert (
        not result.duplicated(["user_id", "item_id"]).any()
        and result.merge(history).empty
    )
    assert result.groupby("user_id").score.is_monotonic_decreasing.all()
    assert len(set(zip(result.user_id, result.item_id)) & holdout_pairs) > 1.3 * len(
        baseline & holdout_pairs
    )


def test_recommends_remaining_items_when_few_are_unseen(spark):
    items_by_user = {1: range(30), 2: range(27), 3: [29]}
    rows = [
        (0, user, item, None, "pv", 0)
        for user, items in items_by_user.items()
        for item in items
    ]
    result = recommend_items(frame(spark, SCHEMAS["behavior_events"], rows))
    expected = [(2, item) for item in (27, 28, 29)] + [(3, item) for item in range(10)]
    assert collect_sorted_rows(result, "user_id", "item_id") == expected


def test_purchase_scores_rank_buyers_first(spark, sample):
    result = purchase_propensity(spark, sample).toPandas()
    assert result.score.between(0, 1).all() and result.user_id.is_unique
    assert compute_roc_auc(result.score, result.bought) >= 0.75


def test_purchase_scores_have_no_leakage_from_test_period(spark, odd_folder):
    events = read_table(spark, odd_folder, "behavior_events")
    in_test_period = col("ts") >= lit("2025-03-16 00:00:00Z").cast("timestamp")
    masked_events = events.withColumn(
        "behavior", when(in_test_period, "pv").otherwise(col("behavior"))
    )
    original = collect_sorted_rows(backtest(events))
    masked = collect_sorted_rows(backtest(masked_events))
    assert any(bought for *_, bought in original) and not any(
        bought for *_, bought in masked
    )
    assert [row[1] for row in original] == pytest.approx([row[1] for row in masked])


def test_fraud_scores_rank_held_out_fraudulent_users_first(spark, sample):
    result = click_fraud_model(spark, sample).toPandas()
    labeled = result[result.held_out & result.is_fraud.notna()]
    assert compute_roc_auc(labeled.score, labeled.is_fraud) >= 0.9


def test_fraud_model_scores_every_user_and_nulls_conflicting_labels(spark, odd_folder):
    expected = run_duckdb_sql(
        odd_folder,
        """SELECT user_id, if(count(DISTINCT is_fraud) = 1, max(is_fraud), NULL), user_id % 5 = 0
        FROM ad_clicks LEFT JOIN click_reviews USING (user_id)
        WHERE user_id NOTNULL GROUP BY user_id ORDER BY user_id""",
    )
    result = collect_sorted_rows(click_fraud_model(spark, odd_folder))
    assert [row[:3] for row in result] == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert all(0 <= score <= 1 for *_, score in result)


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(spark, sample):
    result = shopper_segments(spark, sample).toPandas()
    points = np.log1p(result[["pv", "favs", "carts", "buys"]])
    centroids = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_few_distinct_points_each_get_a_segment(spark, distinct_points):
    view_counts = [min(user + 1, distinct_points) for user in range(40)]
    rows = [
        (0, user, 1, 1, "pv", 0)
        for user, count in enumerate(view_counts)
        for _ in range(count)
    ]
    result = segment_shoppers(frame(spark, SCHEMAS["behavior_events"], rows))
    assignments = collect_sorted_rows(result.select("segment", "pv").distinct())
    assert [segment for segment, _ in assignments] == list(range(distinct_points))


def test_forecast_beats_weekly_mean_baseline(spark, sample):
    reference = query_to_pandas(
        sample,
        """-- uses: timed_views
        SELECT category_id, count(*) FILTER (age BETWEEN 1 AND 7) / 168 AS flat,
               count(*) FILTER (age = 0) AS target_views
        FROM (SELECT *, max(ts::DATE) OVER () - ts::DATE AS age
              FROM timed_views WHERE category_id NOTNULL)
        GROUP BY category_id HAVING max(age) > 0""",
    )
    result = (
        traffic.traffic_forecast(spark, sample).toPandas().merge(reference, how="outer")
    )
    assert (
        len(result) == 24 * len(reference)
        and result.actual_pv.sum() == reference.target_views.sum()
    )
    assert (result.forecast_pv >= 0).all()
    mse = result[["forecast_pv", "flat"]].sub(result.actual_pv, axis=0).pow(2).mean()
    assert mse["forecast_pv"] <= 0.9 * mse["flat"]


def test_night_login_from_new_ip_scores_highest(spark):
    # Synthetic data: daily noon logins from one IP, then a successful brute-force attack from another.
    normal_logins = [
        (day, 1, "home", "success", day * 86_400 + 43_200) for day in range(20)
    ]
    failed_logins = [
        (20 + attempt, 1, "elsewhere", "fail", attempt) for attempt in range(30)
    ]
    rows = [*normal_logins, *failed_logins, (50, 1, "elsewhere", "success", 31)]
    scored = compute_anomaly_scores(frame(spark, SCHEMAS["login_events"], rows))
    scores = [score for _, score in collect_sorted_rows(scored, "seq", "score")]
    assert max(scores[:20]) < min(scores[20:50]) and max(scores[20:50]) < scores[50]


def test_every_login_gets_a_finite_score(spark, odd_folder):
    scored = collect_sorted_rows(
        login_anomaly_scores(spark, odd_folder), "seq", "score"
    )
    logins = read_table(spark, odd_folder, "login_events")
    assert [row[:1] for row in scored] == collect_sorted_rows(logins, "seq")
    assert all(0 <= score < 100 for _, score in scored)


def test_models_meet_auc_targets_on_validation_split(spark, sample):
    """Tune against these validation scores so that the held-out test set stays untouched."""
    history = split_last_days(read_table(spark, sample, "behavior_events")).history
    purchase_scores = backtest(history).toPandas()
    assert compute_roc_auc(purchase_scores.score, purchase_scores.bought) > 0.7

    reviews = read_table(spark, sample, "click_reviews").where("user_id % 5 != 0")
    fraud_scores = compute_fraud_scores(
        read_table(spark, sample, "ad_clicks"), reviews, hold_out_every=4
    )
    labeled = fraud_scores.where("held_out AND is_fraud IS NOT NULL").toPandas()
    assert compute_roc_auc(labeled.score, labeled.is_fraud) > 0.85


def test_anomaly_scores_rank_labeled_attacks_first(spark, sample):
    labels = query_to_pandas(
        sample, "SELECT login_seq AS seq, is_attack FROM login_reviews"
    ).dropna()
    labeled = (
        login_anomaly_scores(spark, sample)
        .select("seq", "score")
        .toPandas()
        .merge(labels)
    )
    assert compute_roc_auc(labeled.score, labeled.is_attack) > 0.75
