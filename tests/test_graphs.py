"""Test graph algorithms and Markov chain attribution against reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import count, pairwise

import numpy as np
import pytest

from tests.building import frame, in_order, collect_sorted_rows
from tests.comparing import run_duckdb_sql
from tillstream.logins.links import compute_suspect_distances
from tillstream.marketing import attribution
from tillstream.marketing.attribution import compute_removal_effects
from tillstream.operators import graphs
from tillstream.pages.queries import page_importance
from tillstream.plain_sql import load_plain_sql
from tillstream.sources.tables import SCHEMAS, read_table


def reference_stationary_scores(nodes: list, edges: list[tuple]) -> dict:
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for node, target, probability in edges:
        transition_matrix[nodes.index(target), nodes.index(node)] = probability
    weights = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.ones(len(nodes))
    )
    return dict(zip(nodes, weights / weights.sum()))


def reference_install_rate(events: list[tuple], removed_channel: str | None) -> float:
    """Compute the install probability by building device paths and iterating the Markov chain."""
    events_by_device = defaultdict(list)
    transitions = defaultdict(Counter)
    for device, behavior, channel, ts in set(events):
        if device is not None and ts is not None:
            events_by_device[device].append((ts, behavior, channel))
    for rows in events_by_device.values():
        install_ts = min(
            (ts for ts, kind, _ in rows if kind == "install"), default=np.inf
        )
        views = [
            (ts, channel)
            for ts, kind, channel in rows
            if kind == "view" and channel is not None
        ]
        if path := [channel for ts, channel in sorted(views) if ts <= install_ts]:
            for state, next_state in pairwise(
                [0, *path, 1 if install_ts < np.inf else 2]
            ):
                transitions[state][next_state] += 1
    probabilities = defaultdict(float, {1: 1.0})
    for _ in range(2_000):
        for state in transitions.keys() - {removed_channel}:
            outgoing = transitions[state]
            probabilities[state] = (
                sum(probabilities[dst] * outgoing[dst] for dst in outgoing)
                / outgoing.total()
            )
    return probabilities[0]


def assert_rates_match(result, events: list[tuple], channels: list[str]) -> None:
    rows = collect_sorted_rows(result)
    base_rate = reference_install_rate(events, None)
    assert [row[0] for row in rows] == channels
    for channel, *rates in rows:
        removal_rate = reference_install_rate(events, channel)
        assert rates == pytest.approx(
            [base_rate, removal_rate, removal_rate / base_rate], abs=1e-11
        )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = [(900, leaf) for leaf in range(500, 700)]
    edges = frame(spark, "a bigint, b bigint", [*pairwise(chain), *star, (950, 950)])
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 700), 900]
    ]
    assert collect_sorted_rows(graphs.connected_components(edges)) == expected


def test_shortcut_edges_preserve_distances_and_tie_breaking(spark, monkeypatch):
    monkeypatch.setattr(graphs, "PASSES_WITHOUT_SHORTCUTS", 1)
    ring = [(node, (node + 1) % 200, 1) for node in range(200)]
    edges = frame(spark, "a bigint, b bigint, length int", [*ring, (300, 301, 1)])
    sources = frame(spark, "node bigint, source bigint", [(0, 0), (50, 50), (999, 999)])
    expected = [
        (
            node,
            *min(
                (min((node - start) % 200, (start - node) % 200), start)
                for start in (0, 50)
            ),
        )
        for node in range(200)
    ]
    assert collect_sorted_rows(graphs.nearest_sources(edges, sources)) == in_order(
        [*expected, (999, 0, 999)]
    )


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    edges = [(0, 0, 0.25), (0, 1, 0.25), (0, 2, 0.5), (1, 0, 0.5), (1, 3, 0.5)]
    scores = graphs.page_rank(
        frame(spark, "node bigint", [(node,) for node in range(5)]),
        frame(spark, "node bigint, target bigint, share double", edges),
    )
    assert dict(collect_sorted_rows(scores)) == pytest.approx(
        reference_stationary_scores([*range(5)], edges), abs=1e-9
    )


def test_page_importance_matches_stationary_distribution(spark, odd_folder):
    transitions = run_duckdb_sql(
        odd_folder, load_plain_sql("page_transitions")
    ).to_pylist()
    edges = [(row["from_url"], row["to_url"], row["step_share"]) for row in transitions]
    expected = reference_stationary_scores(
        sorted({url for edge in edges for url in edge[:2]}), edges
    )
    assert dict(
        collect_sorted_rows(page_importance(spark, odd_folder))
    ) == pytest.approx(expected, abs=1e-9)


def test_removal_effects_match_reference_markov_chain(spark, odd_folder):
    events = read_table(spark, odd_folder, "app_events")
    assert_rates_match(
        compute_removal_effects(events),
        collect_sorted_rows(events),
        ["", "chat", "store"],
    )


def test_removal_effects_converge_quickly_with_many_channels_and_self_loop(
    spark, monkeypatch
):
    release_calls = []
    monkeypatch.setattr(attribution, "release", release_calls.append)
    events = [(str(device), "view", f"c{device}", 0) for device in range(501)]
    events += [("0", "view", "c0", ts) for ts in range(1, 1_000)] + [
        ("0", "install", None, 1_000)
    ]
    effects = compute_removal_effects(frame(spark, SCHEMAS["app_events"], events))
    shares = dict(collect_sorted_rows(effects, "channel", "retained_share"))
    assert shares == pytest.approx(
        {f"c{n}": float(n > 0) for n in range(501)}, abs=1e-9
    )
    assert len(release_calls) <= 16


def test_suspect_distances_converge_quickly_on_long_chain_of_shared_ips(
    spark, monkeypatch
):
    iteration_counter = count(1)
    monkeypatch.setattr(graphs, "count", lambda _: iteration_counter)
    logins = [
        (0, user, str(n), "success", 0)
        for n in range(300)
        for user in (n, n + 1, -n - 1)
    ]
    suspects = frame(spark, "user_id bigint", [(0,)])
    distances = compute_suspect_distances(
        suspects, frame(spark, SCHEMAS["login_events"], logins)
    )
    assert collect_sorted_rows(distances) == [
        (user, abs(user), 0) for user in range(-300, 301)
    ]
    assert next(iteration_counter) <= 25


def test_retained_share_is_null_without_installs(spark):
    events = frame(spark, SCHEMAS["app_events"], [("d", "view", "a", 0)])
    assert collect_sorted_rows(compute_removal_effects(events)) == [("a", 0, 0, None)]
