"""Parallel prefix scan for logic in which each row depends on the previous row's state.

Such logic usually loops over all rows of a key in a single task. If consecutive steps can be
combined, it can be evaluated as a tree instead: blocks of ``BLOCK_ROWS`` steps are combined
recursively, and the resulting states are propagated back down. No group ever exceeds
``BLOCK_ROWS`` rows, and a key with n rows needs log n levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    row_number,
    sort_array,
    struct,
    when,
)

from tillstream.functions.time import floor_div

BLOCK_ROWS = 64


class Fold(Protocol):
    """A state machine with composable steps."""

    def start(self) -> Column:
        """Return the initial state of a key."""

    def apply(self, state: Column, step: Column) -> Column:
        """Return the result of applying ``step`` to ``state``."""

    def combine(self, first: Column, second: Column) -> Column:
        """Return a single step equivalent to ``first`` followed by ``second``."""


def with_state_before(df: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Add ``state``, the result of applying the steps of all preceding rows of the same key.

    ``df`` must have ``step`` and ``position`` columns. Positions must be consecutive and
    non-negative within a key, and keys must not be null. Materialize ``df`` first, because it is
    read once per level.
    """
    max_position = df.agg(F.max("position")).first()[0] or 0
    return _fold_level(df, list(keys), fold, max_position)


def _fold_level(
    df: DataFrame, keys: list[str], fold: Fold, max_position: int
) -> DataFrame:
    df = df.withColumn("_block", floor_div(col("position"), BLOCK_ROWS))
    initial_state = fold.start()
    if max_position >= BLOCK_ROWS:
        block_steps_df = _combine_block_steps(df, keys, fold)
        states = _fold_level(
            block_steps_df, keys, fold, max_position // BLOCK_ROWS
        ).select(
            *keys,
            (col("position") + 1).alias("_block"),
            fold.apply(col("state"), col("step")).alias("_entering"),
        )
        df = df.join(states, [*keys, "_block"], "left")
        initial_state = coalesce("_entering", initial_state)
    block_window = Window.partitionBy(*keys, "_block").orderBy("position")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def append_next_state(acc: Column, step: Column) -> Column:
        return concat(acc, array(fold.apply(element_at(acc, -1), step)))

    # Fold each block only once, on its first row. The other rows index into that array of states.
    states = aggregate(
        collect_list("step").over(full_block_window),
        array(initial_state),
        append_next_state,
    )
    return (
        df.withColumn("_place", row_number().over(block_window))
        .withColumn("_states", when(col("_place") == 1, states))
        .withColumn(
            "state",
            element_at(F.first("_states").over(full_block_window), col("_place")),
        )
        .drop("_block", "_entering", "_place", "_states")
    )


def _combine_block_steps(df: DataFrame, keys: list[str], fold: Fold) -> DataFrame:
    """Reduce each block to one step, skipping blocks that end early and so have no successor."""
    sorted_steps = sort_array(collect_list(struct("position", "step")))["step"]
    steps = col("_steps")
    combined_step = aggregate(F.slice(steps, 2, BLOCK_ROWS), steps[0], fold.combine)
    return (
        df.groupBy(*keys, "_block")
        .agg(sorted_steps.alias("_steps"), F.max("position").alias("_last"))
        .filter((col("_last") + 1) % BLOCK_ROWS == 0)
        .select(*keys, col("_block").alias("position"), combined_step.alias("step"))
    )
