"""Ad click counts by province and last-click purchase attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.ads.cap import DEFAULT_CAP, ClickCap, add_click_numbers
from tillstream.functions.events import has, is_purchase
from tillstream.functions.time import DAY, HOUR, SECOND
from tillstream.operators.joins import TimeRange, as_of_join
from tillstream.operators.windows import SlidingWindows
from tillstream.plans.lineage import materialize

LAST_HOUR = SlidingWindows(size=HOUR, slide=5 * SECOND)
LAST_DAY = SlidingWindows(size=DAY, slide=5 * SECOND)


def count_billable_by_province(
    clicks: DataFrame, windows: SlidingWindows = LAST_HOUR, cap: ClickCap = DEFAULT_CAP
) -> DataFrame:
    """Count the clicks within the cap, returning ``(window_end, province, cnt)``."""
    return windows.counts(
        add_click_numbers(clicks, cap).filter(cap.is_billable()), ["province"]
    )


def count_province_window_runs(
    clicks: DataFrame, windows: SlidingWindows = LAST_DAY
) -> DataFrame:
    """Count all clicks per province and sliding window, with one row per run of equal counts."""
    keys = ["province"]
    window_runs = windows.stretches(windows.spans(clicks.filter(has("ts")), keys), keys)
    return windows.longest_stretches(window_runs, keys).select(
        "province",
        windows.end_of(col("first_window")).alias("first_window_end"),
        windows.end_of(col("last_window")).alias("last_window_end"),
        "cnt",
    )


def attribute_purchases(
    events: DataFrame,
    clicks: DataFrame,
    lookback: timedelta = DAY,
    cap: ClickCap = DEFAULT_CAP,
) -> DataFrame:
    """Join each purchase to the buyer's last billable click within ``lookback``, if any."""
    billable = add_click_numbers(clicks, cap).filter(cap.is_billable())
    billable = materialize(billable.select("user_id", "ts", "seq", "ad_id"))
    purchases = events.filter(is_purchase() & has("user_id", "ts"))
    purchases = purchases.select("seq", "user_id", "item_id", "ts")
    matched = as_of_join(
        purchases, billable, ["user_id"], TimeRange(before=lookback), take="last"
    )
    return matched.select(
        col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        col("ts").alias("buy_ts"),
        col("match.seq").alias("click_seq"),
        "match.ad_id",
        col("match.ts").alias("click_ts"),
    )
