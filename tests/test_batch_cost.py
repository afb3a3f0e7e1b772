"""Check that the I/O of a small batch is independent of the job's accumulated history."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table
from tests.concurrency import submit_test_cases
from tillstream.ads.jobs import ad_clicks
from tillstream.logins.jobs import instant_login_pairs
from tillstream.orders.jobs import order_status
from tillstream.payments.jobs import reconcile_payments
from tillstream.shoppers.jobs import cart_abandonment, user_sessions
from tillstream.shoppers.risk import risky_purchases
from tillstream.sources.tables import SCHEMAS
from tillstream.traffic.jobs import unique_visitors

DAY, MICROS = 86_400, 1_000_000


def make_feed_line_source(feed: str, line_template: str):
    return "feed_lines", lambda key, ts: (
        feed,
        "file",
        line_template.format(key=key, ts=ts),
    )


CART_SOURCE = "behavior_events", lambda key, ts: (key, 1, 1, "cart", ts * MICROS)
FAILED_LOGIN_SOURCE = "login_events", lambda key, ts: (key, "a", "fail", ts * MICROS)
# Each case is (job, input table, function that builds a row from a key and a timestamp).
CASES = {
    "sessions": (user_sessions, *CART_SOURCE),
    "carts": (cart_abandonment, *CART_SOURCE),
    "login pairs": (instant_login_pairs, *FAILED_LOGIN_SOURCE),
    "clicks": (ad_clicks, *make_feed_line_source("ad_click", "{key},1,north,x,{ts}")),
    "visitors": (
        unique_visitors,
        *make_feed_line_source("behavior", "{key},1,1,pv,{ts}"),
    ),
    "orders": (order_status, *make_feed_line_source("order", "{key},create,,{ts}")),
    "idle clicks": (
        risky_purchases,
        *make_feed_line_source("behavior", "{key},1,1,buy,{ts}"),
    ),
    "idle receipts": (
        reconcile_payments,
        *make_feed_line_source("order", "{key},pay,t{ts},{ts}"),
    ),
}


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.fixture(scope="module")
def written(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("batch_cost")

    def count_rows_written_after_history(name: str) -> int:
        (job, table, make_row), source_dir, output_dir = (
            CASES[name],
            root / f"{name}_in",
            root / name,
        )
        source_dir.mkdir()

        def run_batch(keys: range, *start_times: int) -> set[Path]:
            rows = [
                (start + key, *make_row(key, start + key))
                for start in start_times
                for key in keys
            ]
            pq.write_table(
                make_arrow_table(SCHEMAS[table], rows),
                source_dir / f"{start_times[0]}.parquet",
            )
            existing_files = set(output_dir.rglob("*.parquet"))
            job(spark, str(source_dir), str(output_dir))
            return set(output_dir.rglob("*.parquet")) - existing_files

        history_files = run_batch(range(200), *range(0, 10 * DAY, DAY))
        run_batch(range(3), 20 * DAY)
        # Corrupt the historical files so that the next batch fails if it reads any of them.
        for file in history_files:
            file.write_bytes(b"unreadable")
        return count_parquet_rows(run_batch(range(3), 20 * DAY + 3))

    yield from submit_test_cases(request, count_rows_written_after_history)


@pytest.mark.parametrize("name", CASES)
def test_small_batch_skips_old_partitions_and_writes_few_rows(written, name):
    assert 0 < written[name].result() <= 20
