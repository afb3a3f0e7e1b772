"""Approximate heavy-hitter detection over item views, using a frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit

from tillstream.functions.time import utc_date
from tillstream.items.rankings import item_views

# A frequent-items sketch with n counters has a count error of at most (this factor / n) * rows.
SKETCH_ERROR_FACTOR = 3.5


def find_heavy_hitters(
    events: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find items with at least ``share`` of a UTC day's views, using a fixed-size sketch per day.

    There are no false negatives, and no item below ``share - tolerance`` is returned. The error in
    ``cnt_estimate`` is less than ``tolerance / 2`` times ``day_views``, which is exact.
    """
    if not 0 < tolerance < share:
        raise ValueError(f"tolerance must lie between 0 and the share, got {tolerance}")
    max_items = math.ceil(1 / (share - tolerance))
    num_counters = max(max_items, math.ceil(SKETCH_ERROR_FACTOR / (tolerance / 2)))
    top_k = call_function(
        "approx_top_k", col("item_id"), lit(max_items), lit(num_counters)
    )
    return (
        item_views(events)
        .groupBy(utc_date("ts").alias("view_day"))
        .agg(top_k.alias("frequent"), count("*").alias("day_views"))
        .select(
            "view_day", inline("frequent").alias("item_id", "cnt_estimate"), "day_views"
        )
        .filter(col("cnt_estimate") >= col("day_views") * (share - tolerance / 2))
    )
