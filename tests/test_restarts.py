"""Test that jobs produce the same output with incremental input and restarts from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.building import collect_sorted_rows
from tests.comparing import assert_tables_equal, run_duckdb_sql
from tests.concurrency import submit_test_cases
from tillstream.ads import jobs as ads
from tillstream.ingest import consuming, late_rows, loading, publishing
from tillstream.items import jobs as items
from tillstream.logins import jobs as logins
from tillstream.marketing import jobs as marketing
from tillstream.orders import jobs as orders
from tillstream.pages import jobs as pages
from tillstream.payments import jobs as payments
from tillstream.plain_sql import expand_uses_directives, load_plain_sql
from tillstream.shoppers import jobs as shoppers
from tillstream.shoppers import risk
from tillstream.streaming.output import Output
from tillstream.streaming.runner import DRAIN
from tillstream.traffic import jobs as traffic

NUM_PARTS = 3


def lines_by_time_sql(*feeds: str) -> str:
    return f"""
        SELECT seq, feed, file_name, line FROM ({load_plain_sql("parsed_lines")})
        WHERE feed IN {list(feeds)} ORDER BY ts, hash(seq)"""


def arrival_order_sql(table: str) -> str:
    return f"SELECT * FROM {table} ORDER BY seq"


def shuffled_order_sql(table: str) -> str:
    return f"SELECT * FROM {table} ORDER BY hash(row_number() OVER ())"


RECORDS_BY_TIME_SQL = f"""
    SELECT behavior_topic.* FROM behavior_topic
    LEFT JOIN ({load_plain_sql("topic_events")}) USING (topic_partition, topic_offset)
    ORDER BY ts, hash(row_number() OVER ())"""
APP_EVENTS_BY_TIME_SQL = "SELECT * FROM app_events ORDER BY ts"
BEHAVIOR_LINES_SQL = lines_by_time_sql("behavior")
LOGIN_LINES_SQL = lines_by_time_sql("login")
ORDER_LINES_SQL = lines_by_time_sql("order")
PAYMENT_LINES_SQL = lines_by_time_sql("order", "receipt")
LOG_LINES_SQL = arrival_order_sql("access_lines")
BEHAVIOR_EVENTS_SQL = shuffled_order_sql("behavior_events")
LOGIN_EVENTS_SQL = arrival_order_sql("login_events")


def tables(*names: str) -> Callable[[Output], DataFrame]:
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return lambda output: reduce(union, map(output.read, names))


@dataclass(frozen=True)
class RestartCase:
    job: Callable[..., Output]
    ordered_input: str
    result: Callable[[Output], DataFrame]


CASES = {
    "ingest_feed_lines": RestartCase(
        loading.load_feeds, shuffled_order_sql("feed_lines"), loading.all_feeds
    ),
    "ingest_access_log": RestartCase(
        loading.load_access_log, LOG_LINES_SQL, tables("requests")
    ),
    "ingest_behavior_topic": RestartCase(
        consuming.load_behavior_topic,
        shuffled_order_sql("behavior_topic"),
        tables("events"),
    ),
    "publish_lines_job": RestartCase(
        publishing.publish_lines, shuffled_order_sql("feed_lines"), tables("records")
    ),
    "hot_items_job": RestartCase(
        items.hot_items, RECORDS_BY_TIME_SQL, tables("ranking")
    ),
    "hot_items_sql_job": RestartCase(
        items.hot_items_sql,
        BEHAVIOR_LINES_SQL,
        lambda output: items.replay_changelog(output.read("changelog")),
    ),
    "hot_pages_job": RestartCase(pages.hot_pages, LOG_LINES_SQL, tables("ranking")),
    "page_views_job": RestartCase(
        traffic.page_views, BEHAVIOR_LINES_SQL, tables("page_views")
    ),
    "unique_visitors_job": RestartCase(
        traffic.unique_visitors, BEHAVIOR_LINES_SQL, tables("visitors")
    ),
    "bitmap_visitors_job": RestartCase(
        traffic.bitmap_visitors, BEHAVIOR_LINES_SQL, tables("visitors")
    ),
    "stream_hourly_dashboard": RestartCase(
        traffic.dashboard, BEHAVIOR_EVENTS_SQL, tables("dashboard")
    ),
    "ad_clicks_job": RestartCase(
        ads.ad_clicks, lines_by_time_sql("ad_click"), tables("counts")
    ),
    "app_channels_job": RestartCase(
        marketing.app_channels, APP_EVENTS_BY_TIME_SQL, tables("counts")
    ),
    "login_burst_job": RestartCase(
        logins.login_bursts, LOGIN_LINES_SQL, tables("warnings")
    ),
    "login_pair_job": RestartCase(
        logins.login_pairs, LOGIN_LINES_SQL, tables("warnings")
    ),
    "login_triple_job": RestartCase(
        logins.login_streaks, LOGIN_LINES_SQL, tables("warnings")
    ),
    "stream_instant_login_pairs": RestartCase(
        logins.instant_login_pairs, LOGIN_EVENTS_SQL, tables("warnings")
    ),
    "stream_timely_login_triples": RestartCase(
        logins.timely_login_streaks, LOGIN_EVENTS_SQL, tables("warnings")
    ),
    "order_timeout_job": RestartCase(
        orders.order_timeouts, ORDER_LINES_SQL, tables("paid", "timed_out")
    ),
    "order_status_job": RestartCase(
        orders.order_status, ORDER_LINES_SQL, tables("paid", "irregular")
    ),
    "stream_order_state": RestartCase(
        orders.order_state, shuffled_order_sql("order_events"), tables("orders")
    ),
    "payment_match_job": RestartCase(
        payments.match_payments, PAYMENT_LINES_SQL, tables("matched")
    ),
    "payment_reconcile_job": RestartCase(
        payments.reconcile_payments,
        PAYMENT_LINES_SQL,
        tables("matched", "unmatched_payments", "unmatched_receipts"),
    ),
    "instant_reconcile_job": RestartCase(
        payments.reconcile_instantly,
        arrival_order_sql("feed_lines"),
        tables("matched", "unmatched_payments", "unmatched_receipts", "waiting"),
    ),
    "risky_purchases_job": RestartCase(
        risk.risky_purchases,
        lines_by_time_sql("behavior", "ad_click", "login"),
        tables("review_queue"),
    ),
    "stream_dedup_behavior": RestartCase(
        shoppers.deduplicate, BEHAVIOR_EVENTS_SQL, tables("events")
    ),
    "stream_user_sessions": RestartCase(
        shoppers.user_sessions, BEHAVIOR_EVENTS_SQL, tables("sessions")
    ),
    "stream_cart_abandonment": RestartCase(
        shoppers.cart_abandonment, BEHAVIOR_EVENTS_SQL, tables("bought", "abandoned")
    ),
}


def rejects(*feeds: str) -> str:
    return f"-- uses: feed_line_rejects\nFROM feed_line_rejects WHERE feed IN {list(feeds)}"


SIDE_OUTPUTS = {
    (
        "ingest_feed_lines",
        "quarantine",
    ): "-- uses: feed_line_rejects\nFROM feed_line_rejects",
    ("page_views_job", "quarantine"): rejects("behavior"),
    ("login_burst_job", "quarantine"): rejects("login"),
    ("payment_match_job", "quarantine"): rejects("order", "receipt"),
    ("payment_reconcile_job", "quarantine"): rejects("order", "receipt"),
    ("hot_items_job", "events"): "-- uses: topic_events\nFROM topic_events",
    (
        "hot_items_job",
        "quarantine",
    ): """-- uses: topic_events
        SELECT DISTINCT topic_partition, topic_offset, payload
        FROM behavior_topic ANTI JOIN topic_events USING (topic_partition, topic_offset)""",
    ("hot_items_job", "leaderboards"): """-- uses: hot_items_job
        SELECT DISTINCT window_end FROM hot_items_job""",
    (
        "hot_pages_job",
        "counts",
    ): "-- uses: corrected_url_counts\nFROM corrected_url_counts",
    ("hot_pages_job", "leaderboards"): """-- uses: hot_pages_job
        SELECT DISTINCT window_end FROM hot_pages_job""",
    (
        "hot_pages_job",
        "late",
    ): """-- uses: logged_requests as page_requests, request_lateness
        SELECT seq, url, ts FROM request_lateness WHERE status = 'too_late'""",
    (
        "ad_clicks_job",
        "warnings",
    ): """-- uses: feed_events as ad_clicks, blacklist_warnings
        FROM blacklist_warnings""",
    ("app_channels_job", "untimed"): "FROM app_events WHERE ts IS NULL",
    (
        "stream_timely_login_triples",
        "late",
    ): """-- uses: known_logins, timely_logins
        SELECT seq, user_id, ts FROM known_logins ANTI JOIN timely_logins USING (seq)""",
    ("order_timeout_job", "timed_out"): """-- uses: order_timeout_job
        FROM order_timeout_job WHERE status = 'timeout'""",
    (
        "stream_order_state",
        "incomplete",
    ): "FROM order_events WHERE order_id IS NULL OR ts IS NULL",
    ("stream_dedup_behavior", "untimed"): "FROM behavior_events WHERE ts IS NULL",
}


def write_input_part(rows: pa.Table, part: int, source_dir: Path) -> None:
    start, stop = (
        rows.num_rows * boundary // NUM_PARTS for boundary in (part, part + 1)
    )
    source_dir.mkdir(exist_ok=True)
    pq.write_table(rows.slice(start, stop - start), source_dir / f"part-{part}.parquet")


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after writing the batch's output."""
    for commits_dir in output_dir.glob("_checkpoint/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def resumed(request, spark, odd_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(name: str) -> Output:
        case = CASES[name]
        source_dir = root / f"{name}_source"
        output_dir = root / name
        rows = run_duckdb_sql(odd_folder, case.ordered_input)
        for part in range(NUM_PARTS - 1):
            write_input_part(rows, part, source_dir)
            case.job(spark, str(source_dir), str(output_dir))
        delete_last_commits(output_dir)
        write_input_part(rows, NUM_PARTS - 1, source_dir)
        return case.job(spark, str(source_dir), str(output_dir), run=DRAIN)

    yield from submit_test_cases(request, run_with_restarts)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_duckdb_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_tables_equal(result.select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(("name", "table"), SIDE_OUTPUTS)
def test_side_outputs_are_complete_after_restart(resumed, odd_folder, name, table):
    sql = expand_uses_directives(SIDE_OUTPUTS[name, table])
    assert_matches_sql(resumed[name].result().read(table), sql, odd_folder)


def test_late_rows_are_unchanged_when_live_input_is_split_across_runs(
    spark, odd_folder, tmp_path
):
    rows = run_duckdb_sql(odd_folder, arrival_order_sql("feed_lines"))
    source_dir = tmp_path / "in"
    for parts in ([0], [1, 2]):
        for part in parts:
            write_input_part(rows, part, source_dir)
        late_df = late_rows.replay_live(spark, str(source_dir), str(tmp_path / "out"))
    assert_matches_sql(late_df, load_plain_sql("live_late_rows"), odd_folder)


@pytest.mark.parametrize("name", ["hot_items_sql_job"])
def test_every_retraction_cancels_an_earlier_insert(resumed, name):
    current_rows, num_retractions = set(), 0
    changelog = resumed[name].result().versions("changelog")
    ordered_changes = collect_sorted_rows(
        changelog, "batch", "is_add", "window_end", "rn", "item_id", "cnt"
    )
    for _, is_add, *row in ordered_changes:
        assert (tuple(row) in current_rows) != is_add
        current_rows ^= {tuple(row)}
        num_retractions += not is_add
    assert num_retractions > 0
