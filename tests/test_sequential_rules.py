"""Tests that distributed order-dependent rules match their sequential reference implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, when

from tests.building import frame, in_order, collect_sorted_rows
from tillstream.functions.time import SECOND, shift_timestamp
from tillstream.operators import folds
from tillstream.operators.patterns import (
    assign_bursts,
    aggregate_bursts,
    assign_pairing_cases,
)
from tillstream.payments.one_to_one import reconcile_one_to_one


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Reduce the block size so that a few hundred rows require four levels of blocks."""
    monkeypatch.setattr(folds, "BLOCK_ROWS", 5)


def reference_bursts(events: list[tuple]) -> list[tuple]:
    bursts, burst = [], []
    for ts, seq, key, failed in [*sorted(events), (float("inf"), 0, None, False)]:
        if burst and ts > burst[0][0] + 2:
            bursts.append(
                (burst[0][2], burst[0][1], burst[0][0], burst[-1][0], len(burst))
            )
            burst = []
        burst = [*burst, (ts, seq, key)] if failed else []
    return [burst for burst in bursts if burst[-1] >= 2]


def test_bursts_match_reference_across_event_rates(spark):
    rng, events, expected = random.Random(0), [], []
    for key, (max_gap, success_probability) in enumerate(
        [(1, 0), (4, 0), (40, 0), (24, 0.05)]
    ):
        ts, key_events = 0, []
        for seq in rng.sample(range(key * 1_000, key * 1_000 + 400), 400):
            ts += rng.randint(0, max_gap) / 16
            key_events.append((ts, seq, key, rng.random() >= success_probability))
        events += key_events
        expected += reference_bursts(key_events)

    df = frame(spark, "ts timestamp, seq bigint, key bigint, failed boolean", events)
    burst_events = assign_bursts(df, ["key"], col("failed"), 2 * SECOND)
    assert collect_sorted_rows(aggregate_bursts(burst_events, ["key"], 2)) == in_order(
        expected
    )


def reference_cases(events: list[tuple]) -> list[tuple]:
    cases, pending_side = [], None
    for ts, seq, _, side in sorted(events):
        if pending_side is None or ts > cases[-1][1]:
            cases.append((seq, ts + (9 if side else 2), False))
            pending_side = side
        elif side != pending_side:
            cases[-1], pending_side = (cases[-1][0], ts, True), None
    return cases


def test_pairing_cases_match_reference_across_event_rates(spark):
    rng, events, expected = random.Random(0), [], []
    for key, (time_span, side_probability) in enumerate(
        [(5, 0.5), (400, 0.5), (300, 0.97), (900, 1), (200, 0.05)]
    ):
        seqs = range(key * 1_000, key * 1_000 + 400)
        key_events = [
            (rng.randrange(time_span), seq, key, rng.random() < side_probability)
            for seq in seqs
        ]
        events += key_events
        expected += reference_cases(key_events)

    df = frame(spark, "ts timestamp, seq bigint, key bigint, side boolean", events)
    deadline = when(col("side"), shift_timestamp("ts", 9 * SECOND)).otherwise(
        shift_timestamp("ts", 2 * SECOND)
    )
    cases = assign_pairing_cases(df, ["key"], col("side"), deadline).filter("opens")
    assert collect_sorted_rows(cases, "seq", "closed_ts", "met") == in_order(expected)


def test_one_to_one_reconciliation_matches_reference_with_unbalanced_inputs(spark):
    rng = random.Random(0)

    def generate_events(*counts: int) -> list[tuple]:
        tx_ids = [
            f"t{index}" for index, count in enumerate(counts) for _ in range(count)
        ]
        return sorted(
            (rng.randrange(400) / 2, seq, tx_id) for seq, tx_id in enumerate(tx_ids)
        )

    payments = generate_events(250, 60, 250, 20)
    receipts = generate_events(250, 250, 60, 20)
    unmatched, expected = list(receipts), []
    for ts, seq, tx_id in payments:
        receipt = next(
            (row for row in unmatched if row[2] == tx_id and -3 <= row[0] - ts <= 5),
            None,
        )
        expected.append((seq, receipt and receipt[1]))
        unmatched = [row for row in unmatched if row != receipt]
    expected += [(None, seq) for _, seq, _ in unmatched]

    schema = "ts timestamp, seq bigint, tx_id string, order_id bigint"
    result = reconcile_one_to_one(
        frame(spark, schema, payments), frame(spark, schema, receipts)
    )
    assert collect_sorted_rows(result, "pay_seq", "receipt_seq") == in_order(expected)
