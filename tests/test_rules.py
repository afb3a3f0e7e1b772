"""Tests for business rule boundary conditions and non-default parameters."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col

from tests.building import frame, collect_sorted_rows
from tillstream.ads.cap import ClickCap, add_click_numbers, warnings
from tillstream.functions.time import MINUTE, SECOND
from tillstream.items import baskets
from tillstream.items.baskets import find_co_purchased_pairs
from tillstream.items.rankings import (
    item_views,
    rank_top_items,
    rank_panes_with_sql,
    count_item_views,
    count_view_panes_with_sql,
)
from tillstream.logins import rules
from tillstream.operators.windows import SlidingWindows
from tillstream.orders.status import (
    compute_case_statuses,
    compute_creation_outcomes,
    order_statuses,
    assign_order_cases,
)
from tillstream.pages.lateness import label_request_lateness
from tillstream.payments.matching import find_matching_pairs, reconcile
from tillstream.shoppers.recommendations import recommend_items
from tillstream.shoppers.sessions import sessions
from tillstream.sources.tables import SCHEMAS, read_table
from tillstream.traffic.bitmaps import audit_bitmap_sizes


def table(spark, name, rows):
    """Build a DataFrame with the named table's schema, assigning ``seq`` in row order."""
    return frame(spark, SCHEMAS[name], [(seq, *row) for seq, row in enumerate(rows)])


def logins(spark, *histories):
    """Build login events, one user per history. ``F2`` is a failure and ``S2`` a success at 2s."""
    outcomes = {"F": "fail", "S": "success"}
    rows = [
        (user, None, outcomes[login[0]], int(login[1:]))
        for user, history in enumerate(histories)
        for login in history.split()
    ]
    return table(spark, "login_events", rows)


def orders(spark, *create_and_pay_times):
    rows = [
        (order, event_type, None, ts)
        for order, times in enumerate(create_and_pay_times)
        for event_type, ts in zip(("create", "pay"), times)
    ]
    return table(spark, "order_events", rows)


def test_view_is_counted_in_twelve_sliding_windows(spark):
    counts = count_item_views(table(spark, "behavior_events", [(1, 9, 1, "pv", 300)]))
    assert collect_sorted_rows(counts) == [
        (end - 3_600, end, 9, 1) for end in range(600, 3_901, 300)
    ]


def test_ranking_breaks_ties_by_smallest_item_id(spark):
    events = table(
        spark, "behavior_events", [(1, item, 1, "pv", 0) for item in (6, 5, 4, 3, 2, 1)]
    )
    ranks = rank_top_items(events).select("rn", "item_id").distinct()
    assert collect_sorted_rows(ranks) == [(rank, rank) for rank in range(1, 6)]


def test_sql_and_dataframe_rankings_match_when_slide_does_not_divide_window(
    spark, odd_folder
):
    events = read_table(spark, odd_folder, "behavior_events")
    windows = SlidingWindows(25 * MINUTE, 7 * MINUTE)
    views = item_views(events).withColumn("watermark", col("ts"))
    sql_ranking = rank_panes_with_sql(
        count_view_panes_with_sql(views, windows), windows, top=2
    )
    assert collect_sorted_rows(sql_ranking) == collect_sorted_rows(
        rank_top_items(events, windows, top=2)
    )


def test_lateness_boundaries(spark):
    requests = [("a", "-", ts, "GET", "/") for ts in (1001, 1000, 900, 345, 344)]
    labelled = label_request_lateness(table(spark, "page_requests", requests))
    statuses = [status for _, status in collect_sorted_rows(labelled, "seq", "status")]
    assert statuses == ["on_time", "on_time", "late", "late", "too_late"]


def test_bitmap_collision_counts_two_users_as_one(spark):
    events = table(spark, "behavior_events", [(10, 1, 1, "pv", 0), (23, 1, 1, "pv", 0)])
    assert collect_sorted_rows(
        audit_bitmap_sizes(events, [64, 100]), "bits", "bitmap_uv"
    ) == [(64, 1), (100, 2)]


def test_click_cap_resets_at_local_midnight_and_warns_once(spark):
    cap = ClickCap(max_clicks=1)
    clicks = [(1, 1, "x", "y", ts) for ts in (57_599, 57_600, 57_601, 57_602)]
    numbered = add_click_numbers(table(spark, "ad_clicks", clicks), cap)
    assert collect_sorted_rows(numbered.filter(cap.is_billable()), "ts") == [
        (57_599,),
        (57_600,),
    ]
    assert collect_sorted_rows(warnings(numbered, cap), "ts", "msg") == [
        (57_601, "Click ad over1times today.")
    ]


def test_failure_burst_has_fixed_window_and_is_cancelled_by_success(spark):
    burst_events = rules.assign_failure_bursts(
        logins(spark, "F0 F1 F2 F3 F4", "F0 F1 S2", "F0 F1 S3")
    )
    assert collect_sorted_rows(
        rules.detect_failure_bursts(burst_events), "user_id", "first_fail_ts", "msg"
    ) == [
        (0, 0, "login fail in 2s for3times"),
        (0, 3, "login fail in 2s for2times"),
        (2, 0, "login fail in 2s for2times"),
    ]


def test_failure_pairs_use_event_time_not_arrival_order(spark):
    pairs = rules.failure_pairs(logins(spark, "F0 F1 F3", "F2 S5 F3 F4"))
    assert collect_sorted_rows(pairs, "user_id", "first_fail_ts") == [
        (0, 0),
        (1, 2),
        (1, 3),
    ]


def test_streaks_can_overlap_and_require_consecutive_failures_within_time_limit(spark):
    attempts = logins(spark, "F0 F1 F2 F3", "F0 F1 F5", "F0 F1 S2 F3")
    columns = ("user_id", "first_fail_ts", "last_fail_ts")
    assert collect_sorted_rows(rules.failure_streaks(attempts), *columns) == [
        (0, 0, 2),
        (0, 1, 3),
    ]
    assert collect_sorted_rows(
        rules.failure_streaks(attempts, 4, 4 * SECOND), *columns
    ) == [(0, 0, 3)]


def test_payment_must_be_after_creation_and_before_timeout(spark):
    outcomes = compute_creation_outcomes(
        orders(spark, (0, 899), (0, 900), (1, 0), (None, 0))
    )
    assert collect_sorted_rows(outcomes, "order_id", "msg") == [
        (0, "payed_successfully"),
        (1, "timeout:+900000"),
        (2, "timeout:+901000"),
    ]


def test_payment_after_grace_period_is_reported_separately_from_creation(spark):
    events = orders(spark, (1, 0), (0, 960), (0, 961))
    paired = [(0, "paid"), (1, "paid_late")]
    assert collect_sorted_rows(order_statuses(events), "order_id", "status") == [
        *paired,
        (2, "paid_late"),
    ]
    cases = assign_order_cases(events, 15 * MINUTE, grace=MINUTE)
    with_grace = collect_sorted_rows(
        compute_case_statuses(cases, 15 * MINUTE), "order_id", "status"
    )
    assert with_grace == [*paired, (2, "pay_without_create"), (2, "timeout")]


def test_receipts_match_from_three_seconds_before_to_five_after_payment(spark):
    receipt_times = {
        "a": 96,
        "b": 97,
        "c": 105,
        "d": 106,
        "e": None,
        "": 100,
        None: 100,
    }
    payments = table(
        spark, "order_events", [(1, "pay", tx_id, 100) for tx_id in receipt_times]
    )
    receipts = table(
        spark,
        "receipt_events",
        [(tx_id, "card", ts) for tx_id, ts in receipt_times.items()],
    )
    assert collect_sorted_rows(find_matching_pairs(payments, receipts), "tx_id") == [
        ("b",),
        ("c",),
    ]
    totals = collect_sorted_rows(
        reconcile(payments, receipts).groupBy("status").count()
    )
    assert totals == [("matched", 2), ("unmatched_pay", 5), ("unmatched_receipt", 5)]


def test_payment_and_receipt_with_same_ts_and_seq_leave_no_unmatched_rows(spark):
    payments = table(spark, "order_events", [(1, "pay", "a", 100)])
    receipts = table(spark, "receipt_events", [("a", "card", 100)])
    assert collect_sorted_rows(reconcile(payments, receipts), "status") == [
        ("matched",)
    ]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark):
    events = table(
        spark, "behavior_events", [(1, 1, 1, "pv", ts) for ts in (0, 1_800, 3_600.5)]
    )
    assert collect_sorted_rows(sessions(events), "first_ts", "event_count") == [
        (0, 2),
        (3_600.5, 1),
    ]


def test_co_purchase_counts_do_not_depend_on_basket_size_threshold(spark):
    purchases = [
        range(300),
        range(280, 330),
        [1, 2],
        [1, 2],
        [5, 6],
        [290, 291],
        [7, 320],
        [8, 400],
    ]
    rows = [
        (user, item, 1, "buy", None)
        for user, items in enumerate(purchases)
        for item in items
    ]
    events = table(spark, "behavior_events", rows)
    pairs = collect_sorted_rows(find_co_purchased_pairs(events, small_basket=2))
    assert pairs == collect_sorted_rows(
        find_co_purchased_pairs(events, small_basket=1_000)
    )
    assert {(1, 2, 3), (5, 6, 2), (290, 291, 3), (280, 299, 2)} < {
        row[:3] for row in pairs
    }
    assert len(pairs) == 2 + 20 * 19 // 2


def test_large_baskets_pair_only_shared_items_without_duplicates(spark, monkeypatch):
    captured_dfs = []
    original_pairs_in_blocks = baskets._pairs_in_blocks

    def spy_pairs_in_blocks(*args):
        captured_dfs.append(original_pairs_in_blocks(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(baskets, "_pairs_in_blocks", spy_pairs_in_blocks)
    purchases = [range(200)] * 30 + [range(199, 1_200), [5, 199, 1_000, 1_001]]
    rows = [
        (user, item, 1, "buy", None)
        for user, items in enumerate(purchases)
        for item in items
    ]
    pairs = find_co_purchased_pairs(table(spark, "behavior_events", rows))
    counts = Counter(pair for items in purchases for pair in combinations(items, 2))
    expected = sorted((*pair, count) for pair, count in counts.items() if count > 1)
    assert collect_sorted_rows(pairs, "item_a", "item_b", "both_buyers") == expected
    assert [df.count() for df in captured_dfs] == [30 * 200 * 199 // 2]


def test_recommendations_cover_every_category_the_user_interacted_with(spark):
    user_views = [(0, category, category) for category in range(7)]
    other_views = [(1, 10 + category, category) for category in range(7)]
    popular_views = [(user, item, 99) for user in (2, 3) for item in range(100, 200)]
    events = table(
        spark,
        "behavior_events",
        [(*row, "pv", 0) for row in user_views + other_views + popular_views],
    )
    recommended = recommend_items(events, count=7).filter("user_id = 0")
    assert collect_sorted_rows(recommended, "item_id") == [
        (item,) for _, item, _ in other_views
    ]
