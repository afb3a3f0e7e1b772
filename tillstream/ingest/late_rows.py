"""Replay of a stored log as live input, to find the rows that each feed job treats as late."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.ads import jobs as ads
from tillstream.items import jobs as items
from tillstream.logins import jobs as logins
from tillstream.orders import jobs as orders
from tillstream.payments import jobs as payments
from tillstream.streaming.runner import Run, SharedStream
from tillstream.traffic import jobs as traffic

MAX_CONCURRENT_JOBS = 3
LATE_COLUMNS = ("seq", "ts", "clock", "open_windows", "dropped")
# Jobs grouped by their input feeds.
FEED_JOBS = {
    "behavior": {
        "hot_items_sql": items.hot_items_sql,
        "page_views": traffic.page_views,
        "unique_visitors": traffic.unique_visitors,
        "bitmap_visitors": traffic.bitmap_visitors,
    },
    "ad_click": {"ad_clicks": ads.ad_clicks},
    "login": {
        "login_burst": logins.login_bursts,
        "login_pair": logins.login_pairs,
        "login_triple": logins.login_streaks,
    },
    "order": {
        "order_status": orders.order_status,
        "order_timeout": orders.order_timeouts,
    },
    "order_and_receipt": {
        "payment_reconcile": payments.reconcile_payments,
        "payment_match": payments.match_payments,
    },
}


def replay_live(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run every feed job on a table of lines as live input, and union their ``late`` tables.

    Each job writes to its own folder under ``output``, and later calls resume with any new lines.
    Jobs with the same feeds share one stream, so parsing and watermarking happen only once.
    """

    def run_feed_jobs(feed_group: str) -> list[DataFrame]:
        shared_stream = SharedStream(f"{output}/_streams/{feed_group}", Run(live=True))
        outputs = {
            name: job(spark, source, f"{output}/{name}", run=shared_stream.joining)
            for name, job in FEED_JOBS[feed_group].items()
        }
        shared_stream.run()
        return [
            tables.read("late").select(lit(name).alias("job"), *LATE_COLUMNS)
            for name, tables in outputs.items()
        ]

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_feed_jobs), group)
            for group in FEED_JOBS
        ]
        return reduce(
            DataFrame.union,
            (late_df for future in futures for late_df in future.result()),
        )
