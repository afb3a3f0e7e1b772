"""Daily cap on billable clicks per user and ad."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    row_number,
)

from tillstream.functions.events import has
from tillstream.functions.time import local_date
from tillstream.operators.joins import salted_lookup_join
from tillstream.operators.timeline import EVENT_ORDER, Timeline, count_before
from tillstream.plans.skew import KeySlices

CAP_KEYS = ("user_id", "ad_id", "click_day")
# The exact text of a blacklist warning.
WARNING_MESSAGE = "Click ad over{max_clicks}times today."


@dataclass(frozen=True)
class ClickCap:
    """A limit of ``max_clicks`` billable clicks per user, ad and calendar day in ``zone``."""

    max_clicks: int = 100
    zone: str = "+08:00"

    def is_billable(self) -> Column:
        """Return whether a click numbered by :func:`add_click_numbers` is within the cap."""
        return col("click_no") <= self.max_clicks


DEFAULT_CAP = ClickCap()


def add_click_numbers(
    clicks: DataFrame,
    cap: ClickCap = DEFAULT_CAP,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``click_day`` and ``click_no``, a 1-based row number per user, ad and day by event time.

    Clicks with a null user, ad or timestamp are dropped. If given, ``prior_counts`` holds the
    :func:`daily_counts` of earlier clicks, and numbering continues from those counts.
    """
    dated = _add_click_day(clicks, cap)
    numbered = Timeline(dated, CAP_KEYS).scan(earlier=count_before())
    click_no = col("earlier") + 1
    if prior_counts is not None:
        numbered = salted_lookup_join(
            numbered, prior_counts, CAP_KEYS, "left", KeySlices(dated, CAP_KEYS)
        )
        click_no += coalesce("clicks", lit(0))
    return numbered.select(*dated.columns, click_no.alias("click_no"))


def warnings(numbered_clicks: DataFrame, cap: ClickCap = DEFAULT_CAP) -> DataFrame:
    """Return a warning for the first click that exceeds the cap for each user, ad and day."""
    message = lit(WARNING_MESSAGE.format(max_clicks=cap.max_clicks))
    first_over_cap = numbered_clicks.filter(col("click_no") == cap.max_clicks + 1)
    return first_over_cap.select(*CAP_KEYS, "ts", message.alias("msg"))


def blacklist(clicks: DataFrame, cap: ClickCap = DEFAULT_CAP) -> DataFrame:
    """Compute :func:`warnings` for a static DataFrame of clicks in a single pass.

    Each task shuffles only the first ``max_clicks + 1`` clicks per key, so hot keys need no skew
    handling. Spark applies this window group limit optimization for caps below
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    click_no = row_number().over(Window.partitionBy(*CAP_KEYS).orderBy(*EVENT_ORDER))
    return warnings(_add_click_day(clicks, cap).withColumn("click_no", click_no), cap)


def daily_counts(clicks: DataFrame, cap: ClickCap = DEFAULT_CAP) -> DataFrame:
    """Count ``clicks`` per user, ad and day, including non-billable clicks."""
    return (
        _add_click_day(clicks, cap).groupBy(*CAP_KEYS).agg(count("*").alias("clicks"))
    )


def get_blacklisted_users(clicks: DataFrame, cap: ClickCap = DEFAULT_CAP) -> DataFrame:
    """Return the distinct ``user_id`` of users who exceeded the cap on any ad and day."""
    over_cap = daily_counts(clicks, cap).filter(col("clicks") > cap.max_clicks)
    return over_cap.select("user_id").distinct()


def compute_cap_impact(clicks: DataFrame, cap: ClickCap = DEFAULT_CAP) -> DataFrame:
    """Summarize the clicks dropped by the cap and the users who exceeded it, per ad and day."""
    excess_clicks = greatest(col("clicks") - cap.max_clicks, lit(0))
    return (
        daily_counts(clicks, cap)
        .groupBy("ad_id", "click_day")
        .agg(
            F.sum("clicks").alias("total_clicks"),
            count("*").alias("clickers"),
            F.sum(excess_clicks).alias("dropped_clicks"),
            count_if(excess_clicks > 0).alias("blacklisted"),
            (F.sum(excess_clicks) / F.sum("clicks")).alias("dropped_share"),
        )
    )


def _add_click_day(clicks: DataFrame, cap: ClickCap) -> DataFrame:
    valid_clicks = clicks.filter(has("user_id", "ad_id", "ts"))
    return valid_clicks.withColumn("click_day", local_date("ts", cap.zone))
