"""Markov chain attribution of installs to channels, based on removal effects.

The channels a device viewed before installing form a path from a start state to either an install
or a drop-off. The transitions of all paths define a Markov chain. Removing a channel turns every
visit to it into a drop-off, which lowers the install rate by the probability of reaching the
channel times the probability of installing from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from tillstream.functions.events import has
from tillstream.functions.text import equals
from tillstream.operators.joins import salted_lookup_join
from tillstream.operators.timeline import Timeline, max_before, max_overall
from tillstream.plans.lineage import materialize, materialize_with_metrics, release
from tillstream.plans.skew import get_shuffle_partitions

NEGLIGIBLE_PROBABILITY = 1e-14
RATE_DIGITS = 13


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Compute the install probability with and without each channel, and the ratio of the two."""
    is_path_start = ~has("previous")
    transitions, totals = materialize_with_metrics(
        _count_transitions(events),
        paths=F.sum(when(is_path_start, col("cnt"))),
        installs=F.sum(when(is_path_start, col("installing"))),
    )
    channels = materialize(_compute_channel_totals(transitions))
    outgoing = salted_lookup_join(
        transitions, channels.withColumnRenamed("channel", "previous"), ["previous"]
    )
    transition_probs = outgoing.select(
        "previous", "channel", col("cnt") / col("visits")
    )
    expected_visits = _compute_expected_visits(
        channels, transition_probs.toDF("channel", "at", "chance")
    )

    direct_install_probs = channels.select(
        col("channel").alias("at"), "ends_in_install"
    )
    absorption_stats = (
        expected_visits.join(direct_install_probs, "at")
        .groupBy("channel")
        .agg(
            F.sum(col("expected") * col("ends_in_install")).alias("success"),
            F.sum(when(col("at") == col("channel"), col("expected"))).alias("stays"),
        )
    )
    # A chain fitted to complete paths reproduces their observed install rate and visits per path.
    num_paths = totals["paths"] or 1
    base_rate = lit((totals["installs"] or 0) / num_paths)
    rate_drop = col("visits") / num_paths / col("stays") * col("success")
    rate_without = F.round(greatest(base_rate - rate_drop, lit(0.0)), RATE_DIGITS)
    return absorption_stats.join(channels, "channel").select(
        "channel",
        base_rate.alias("base_rate"),
        rate_without.alias("rate_without"),
        try_divide(rate_without, base_rate).alias("retained_share"),
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``previous`` (null at the start of a path) to ``channel``.

    ``installing`` counts the transitions on paths that end in an install.
    """
    is_install = equals("behavior", "install")
    is_view = equals("behavior", "view") & has("channel")
    relevant_events = events.filter(has("user_id", "ts") & (is_install | is_view))
    touchpoints = relevant_events.select(
        "user_id", "ts", is_install.alias("is_install"), "channel"
    ).distinct()
    with_history = Timeline(
        materialize(touchpoints), ["user_id"], ["ts", "is_install", "channel"]
    ).scan(
        last_touch=max_before(struct("ts", "channel")),
        had_installed=max_before(col("is_install")),
        installs=max_overall(col("is_install")),
    )
    return (
        with_history.filter(~greatest("is_install", "had_installed"))
        .groupBy(col("last_touch.channel").alias("previous"), "channel")
        .agg(count("*").alias("cnt"), count_if("installs").alias("installing"))
    )


def _compute_channel_totals(transitions: DataFrame) -> DataFrame:
    """Compute each channel's ``visits`` and the share that are the last touch before an install."""
    outgoing_adjustments = transitions.filter(has("previous")).select(
        "previous", -col("installing"), lit(0)
    )
    last_touch_rate = F.sum("installing") / F.sum("cnt")
    return (
        transitions.select("channel", "installing", "cnt")
        .union(outgoing_adjustments)
        .groupBy("channel")
        .agg(F.sum("cnt").alias("visits"), last_touch_rate.alias("ends_in_install"))
    )


def _compute_expected_visits(
    channels: DataFrame, transition_probs: DataFrame
) -> DataFrame:
    """Compute the fundamental matrix: the ``expected`` visits to ``at`` starting from ``channel``.

    This is the sum of all powers of the transition matrix Q. Each iteration squares the current
    power, stored in ``chance``, and doubles the number of terms in the sum.
    """
    identity = channels.selectExpr(
        "channel", "channel AS at", "0D AS chance", "1D AS expected"
    )
    matrix = materialize(
        identity.union(transition_probs.withColumn("expected", lit(0.0)))
    )
    value_cols = ("chance", "expected")
    num_partitions = get_shuffle_partitions(transition_probs.sparkSession)
    while True:
        left_matrix = matrix.filter(col("chance") > 0).selectExpr(
            "channel", "at AS via", "chance AS way"
        )
        # The join output is far larger than its inputs, so set the partition count explicitly.
        right_matrix = matrix.withColumnRenamed("channel", "via")
        joined = left_matrix.repartition(num_partitions, "via").join(
            right_matrix, "via"
        )
        products = joined.select(
            "channel", "at", *[col("way") * col(name) for name in value_cols]
        )
        grouped_terms = (
            matrix.withColumn("chance", lit(0.0))
            .union(products)
            .groupBy("channel", "at")
        )
        next_matrix, metrics = materialize_with_metrics(
            grouped_terms.agg(*[F.sum(name).alias(name) for name in value_cols]),
            left=F.max("chance"),
        )
        release(matrix)
        matrix = next_matrix
        if (metrics["left"] or 0) < NEGLIGIBLE_PROBABILITY:
            return matrix.drop("chance")
