"""Funnel analysis over an ordered sequence of steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.skew import KeySlices


def compute_funnel(
    events_df: DataFrame,
    entity_keys: Sequence[str],
    event_time: Column,
    steps: Mapping[str, Column],
    by: str,
) -> DataFrame:
    """Count the entities that reach each of the named ``steps``, grouped by the ``by`` column.

    An entity reaches a step when one of its events meets the step's condition at or after the
    ``event_time`` at which it reached the previous step. It is attributed to the ``by`` value of
    its earliest first-step event, with ties broken by the smallest value.
    """
    slices = KeySlices(events_df, entity_keys)
    events_df = events_df.withColumn("_moment", event_time)
    (first_name, first_condition), *later_steps = steps.items()
    earliest_entry = F.min(
        struct(col("_moment").alias("_since"), col(by).alias("_group"))
    )
    entries_df = (
        events_df.filter(first_condition)
        .groupBy(*entity_keys)
        .agg(earliest_entry.alias("_entry"))
    )
    remaining_df = entries_df.select(*entity_keys, "_entry.*")
    step_dfs = [remaining_df.select("_group", lit(first_name).alias("_step"))]
    for name, condition in later_steps:
        step_events_df = events_df.filter(condition).select(*entity_keys, "_moment")
        remaining_df = (
            salted_lookup_join(step_events_df, remaining_df, entity_keys, slices=slices)
            .filter(col("_moment") >= col("_since"))
            .groupBy(*entity_keys, "_group")
            .agg(F.min("_moment").alias("_since"))
        )
        step_dfs.append(remaining_df.select("_group", lit(name).alias("_step")))
    return (
        reduce(DataFrame.unionByName, step_dfs)
        .groupBy(col("_group").alias(by))
        .agg(*[count_if(col("_step") == name).alias(name) for name in steps])
    )
