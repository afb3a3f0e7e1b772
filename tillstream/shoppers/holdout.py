"""Time-based train/test splits that hold out the latest events for model evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from tillstream.functions.time import DAY, to_micros, period_number

TEST_DAYS = 3


@dataclass(frozen=True)
class HoldoutSplit:
    """Events split at ``cutoff``. Events with a null timestamp are excluded from both sets."""

    history: DataFrame
    test: DataFrame
    cutoff: Column


def split_last_days(events: DataFrame, days: int = TEST_DAYS) -> HoldoutSplit:
    """Hold out the last ``days`` UTC dates, ending on the date of the latest event."""
    last_day = events.agg(period_number(F.max("ts"), DAY)).first()[0] or 0
    return split_at(
        events, timestamp_micros(lit((last_day - days + 1) * to_micros(DAY)))
    )


def split_at(events: DataFrame, cutoff: Column) -> HoldoutSplit:
    """Hold out the events at or after ``cutoff``."""
    return HoldoutSplit(
        events.filter(col("ts") < cutoff), events.filter(col("ts") >= cutoff), cutoff
    )
