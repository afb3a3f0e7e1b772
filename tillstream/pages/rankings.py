"""Sliding-window URL hit counts and rankings computed from stored requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstream.functions.events import has
from tillstream.functions.text import equals
from tillstream.functions.time import MINUTE, SECOND
from tillstream.operators.windows import SlidingWindows

HIT_COUNT_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5 * SECOND)
TOP_PAGES = 3


def is_get_request() -> Column:
    """Return whether the HTTP method is exactly ``GET`` (case-sensitive)."""
    return equals("http_method", "GET")


def hits(requests: DataFrame, assets: bool = True) -> DataFrame:
    """Keep GET requests with a URL and timestamp, dropping CSS and JS if ``assets`` is false."""
    valid_hits = requests.filter(is_get_request() & has("url", "ts"))
    if assets:
        return valid_hits
    return valid_hits.filter(~col("url").endswith(".css") & ~col("url").endswith(".js"))


def count_hits(
    requests: DataFrame, windows: SlidingWindows = HIT_COUNT_WINDOWS
) -> DataFrame:
    """Return ``(window_end, url, cnt)`` for every window and URL with at least one hit."""
    return windows.counts(hits(requests), ["url"])


def rank_top_pages(
    requests: DataFrame,
    windows: SlidingWindows = HIT_COUNT_WINDOWS,
    top: int = TOP_PAGES,
    assets: bool = True,
) -> DataFrame:
    """Return ``(window_end, rn, url, cnt)`` for each window's ``top`` URLs, including late rows."""
    return windows.top_of_spans(
        windows.spans(hits(requests, assets), ["url"]), "url", top
    )
