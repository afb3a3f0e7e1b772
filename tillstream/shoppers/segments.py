"""User segmentation by view, favorite, cart and purchase counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, lit, log1p

from tillstream.functions.events import (
    has,
    is_cart,
    is_favorite,
    is_purchase,
    is_item_view,
)
from tillstream.plans.lineage import materialize, materialize_with_metrics

COUNT_COLUMNS = ("pv", "favs", "carts", "buys")
MAX_ITERATIONS = 300
MAX_RESTARTS = 20


def segment_shoppers(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's event counts and ``segment``, using k-means on ``log1p`` of the counts.

    Many users have identical counts, so the model is fitted on the distinct count vectors, weighted
    by frequency.
    """
    conditions = zip(
        COUNT_COLUMNS, (is_item_view(), is_favorite(), is_cart(), is_purchase())
    )
    by_user = events.filter(has("user_id")).groupBy("user_id")
    user_counts = materialize(
        by_user.agg(
            *[count_if(condition).alias(name) for name, condition in conditions]
        )
    )
    points, metrics = materialize_with_metrics(
        user_counts.groupBy(*COUNT_COLUMNS).count(), points=count("*")
    )
    num_segments = min(num_segments, metrics["points"])
    if num_segments < 2:
        return user_counts.withColumn("segment", lit(0))
    features = array_to_vector(array(*map(log1p, COUNT_COLUMNS)))
    model = _fit_kmeans(points.withColumn("features", features), num_segments)
    return model.transform(user_counts.withColumn("features", features)).drop(
        "features"
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with random initialization if any cluster is empty."""
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
    )
    for seed in range(MAX_RESTARTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
        kmeans.setInitMode("random")
    raise RuntimeError(f"k-means left a segment empty in all of {MAX_RESTARTS} starts")
