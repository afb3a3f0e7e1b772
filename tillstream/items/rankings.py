"""View counts and rankings of items over sliding windows, from stored behavior events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, struct

from tillstream.functions.events import has, is_item_view
from tillstream.functions.time import HOUR, MINUTE, to_micros, shift_timestamp
from tillstream.operators.joins import salted_lookup_join
from tillstream.operators.ranking import leaderboards
from tillstream.operators.windows import RANGE_COLUMNS, SlidingWindows, merge_spans

LAST_HOUR = SlidingWindows(size=HOUR, slide=5 * MINUTE)
TOP_ITEMS = 5

# A pane groups an item's views that fall in the same range of windows. Window n ends n slides
# after the epoch, and a late view counts only in windows that end after its watermark.
VIEW_PANES_SQL = """
SELECT
    item_id,
    (enters - pmod(enters, {slide})) DIV {slide} + 1 AS first_window,
    (leaves - pmod(leaves, {slide})) DIV {slide} AS last_window,
    count(*) AS cnt
FROM (
    SELECT *, unix_micros(greatest(ts, watermark)) AS enters, unix_micros(ts) + {size} AS leaves
    FROM {views}
)
GROUP BY ALL
"""
HOT_ITEMS_SQL = """
WITH counts AS (
    SELECT timestamp_micros(number * {slide}) AS window_end, item_id, sum(cnt) AS cnt
    FROM {panes} LATERAL VIEW explode(sequence(first_window, last_window)) AS number
    GROUP BY number, item_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rn
    FROM counts
)
SELECT window_end, CAST(rn AS BIGINT) AS rn, item_id, cnt FROM ranked WHERE rn <= {top}
"""


def item_views(events: DataFrame) -> DataFrame:
    """Return the view events with a non-null item ID and timestamp."""
    return events.filter(is_item_view() & has("item_id", "ts"))


def count_item_views(
    events: DataFrame, windows: SlidingWindows = LAST_HOUR
) -> DataFrame:
    """Count views per item and window, including the window's start and end."""
    counts = windows.counts(item_views(events), ["item_id"])
    return counts.select(
        shift_timestamp("window_end", -windows.size).alias("window_start"), "*"
    )


def rank_top_items(
    events: DataFrame, windows: SlidingWindows = LAST_HOUR, top: int = TOP_ITEMS
) -> DataFrame:
    """Return ``(window_end, rn, item_id, cnt)`` for the ``top`` most viewed items per window."""
    return windows.top_of_spans(
        windows.spans(item_views(events), ["item_id"]), "item_id", top
    )


def count_view_panes_with_sql(
    views: DataFrame, windows: SlidingWindows, prior_panes: DataFrame | None = None
) -> DataFrame:
    """Count ``views`` per item and pane and merge in ``prior_panes``. Requires ``watermark``."""
    size = to_micros(windows.size)
    slide = to_micros(windows.slide)
    panes = views.sparkSession.sql(VIEW_PANES_SQL, views=views, size=size, slide=slide)
    return (
        panes
        if prior_panes is None
        else merge_spans(panes.unionByName(prior_panes), ["item_id"])
    )


def rank_panes_with_sql(
    panes: DataFrame, windows: SlidingWindows, top: int
) -> DataFrame:
    """Rank in SQL like :func:`rank_top_items`. Suitable for up to a few dozen windows per pane."""
    return panes.sparkSession.sql(
        HOT_ITEMS_SQL, panes=panes, slide=to_micros(windows.slide), top=top
    )


def format_item_leaderboards(
    ranking: DataFrame,
    window_label: str = "Window end",
    item_label: str = "item",
    count_label: str = "views",
) -> DataFrame:
    """Format an item ranking as one human-readable ``report`` per window."""
    return leaderboards(ranking, "item_id", item_label, count_label, window_label)


def rank_top_items_by_category(
    events: DataFrame, windows: SlidingWindows = LAST_HOUR, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank the most viewed items per category and window, with their share of category views.

    Each view uses the category on its own row, and null is treated as a separate category.
    """
    views = item_views(events)
    category_keys = ["category_id"]
    spans = windows.spans(views, [*category_keys, "item_id"])
    ranking = windows.top_of_spans(spans, "item_id", top, within=category_keys)
    totals = windows.counts(views, category_keys).select(
        struct("window_end", *category_keys).alias("_cell"), col("cnt").alias("_total")
    )
    return ranking.join(
        totals, struct("window_end", *category_keys) == col("_cell")
    ).select(*ranking.columns, (col("cnt") / col("_total")).alias("view_share"))


def rank_trending_items(
    events: DataFrame, windows: SlidingWindows = LAST_HOUR, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank each window's items by their increase in views over the window ending at its start."""
    if windows.size % windows.slide:
        raise ValueError(f"no window ends where another begins in {windows}")

    def shift_span(current_weight: int, previous_weight: int, offset: int) -> Column:
        bounds = [(col(name) + offset).alias(name) for name in RANGE_COLUMNS]
        count = col("cnt")
        return struct(
            *bounds,
            (count * current_weight).alias("cnt"),
            (count * previous_weight).alias("previous_cnt"),
        )

    span_pair = array(shift_span(1, 0, 0), shift_span(0, 1, windows.per_event))
    spans = windows.spans(item_views(events), ["item_id"]).select(
        "item_id", inline(span_pair)
    )
    gains = windows.stretches(spans, ["item_id"]).withColumn(
        "gain", col("cnt") - col("previous_cnt")
    )
    return windows.top(gains.filter(col("gain") > 0), "item_id", top, by="gain")


def rank_top_items_excluding_users(
    events: DataFrame,
    excluded_users: DataFrame,
    windows: SlidingWindows = LAST_HOUR,
    top: int = TOP_ITEMS,
) -> DataFrame:
    """Rank items without views from ``excluded_users``, reporting those as ``removed_cnt``."""
    exclusion_flags = excluded_users.select(
        "user_id", lit(True).alias("excluded")
    ).distinct()
    views = item_views(events).select("seq", "user_id", "item_id", "ts")
    spans = windows.spans(
        salted_lookup_join(views, exclusion_flags, ["user_id"], "left"),
        ["item_id"],
        cnt=count_if(isnull("excluded")),
        removed_cnt=F.count("excluded"),
    )
    return windows.top_of_spans(spans, "item_id", top)
