"""Registry of the jobs and queries that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillstream.ads import jobs as ads
from tillstream.ingest import consuming, loading, publishing
from tillstream.items import deliveries
from tillstream.items import jobs as items
from tillstream.logins import jobs as logins
from tillstream.marketing import jobs as marketing
from tillstream.orders import jobs as orders
from tillstream.pages import jobs as pages
from tillstream.payments import jobs as payments
from tillstream.shoppers import jobs as shoppers
from tillstream.shoppers import risk
from tillstream.streaming.output import Output
from tillstream.traffic import jobs as traffic

DOMAINS = (
    "ingest",
    "items",
    "pages",
    "traffic",
    "ads",
    "marketing",
    "logins",
    "orders",
    "payments",
    "shoppers",
)

# Incremental jobs, which take ``(spark, source, output)`` and keyword parameters.
JOBS: tuple[Callable[..., Output], ...] = (
    loading.load_feeds,
    loading.load_feeds_strictly,
    loading.load_access_log,
    loading.land_text_files,
    consuming.load_behavior_topic,
    publishing.publish_lines,
    publishing.publish_events,
    items.hot_items,
    items.hot_items_sql,
    deliveries.update_item_days,
    deliveries.update_ranking_changelog,
    pages.hot_pages,
    traffic.page_views,
    traffic.unique_visitors,
    traffic.bitmap_visitors,
    traffic.estimated_visitors,
    traffic.dashboard,
    ads.ad_clicks,
    marketing.app_channels,
    logins.login_bursts,
    logins.login_pairs,
    logins.login_streaks,
    logins.timely_login_streaks,
    logins.instant_login_pairs,
    orders.order_timeouts,
    orders.order_status,
    orders.order_state,
    payments.match_payments,
    payments.reconcile_payments,
    payments.reconcile_instantly,
    shoppers.deduplicate,
    shoppers.user_sessions,
    shoppers.cart_abandonment,
    risk.risky_purchases,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all domains' ``queries`` modules. Each takes a data folder."""
    modules = [import_module(f"tillstream.{domain}.queries") for domain in DOMAINS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
