"""Schemas, parsing and serialization for the five comma-separated feeds.

Lines are split on every comma, without quoting or trimming. Extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    rlike,
    split,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillstream.functions.events import has
from tillstream.functions.text import (
    with_pushdown_barrier,
    integer_pattern,
    null_if_empty,
)

# The fields of each feed, in line order. ``ts`` is in epoch seconds.
FEED_FIELDS = {
    "behavior": ("user_id", "item_id", "category_id", "behavior", "ts"),
    "ad_click": ("user_id", "ad_id", "province", "city", "ts"),
    "login": ("user_id", "ip", "event_type", "ts"),
    "order": ("order_id", "event_type", "tx_id", "ts"),
    "receipt": ("tx_id", "pay_channel", "ts"),
}
# Bit width of each signed integer field. All other fields except ``ts`` are strings.
ID_BITS = {"user_id": 64, "item_id": 64, "category_id": 32, "ad_id": 64, "order_id": 64}
# The end of 2099. Larger values are most likely epoch milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_799

_ID_PATTERNS = {
    name: integer_pattern(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
    for name, bits in ID_BITS.items()
}
_NUMBER_PATTERNS = {**_ID_PATTERNS, "ts": integer_pattern(0, MAX_EPOCH_SECONDS)}


def validate_feed_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line`` against the schema of its ``feed`` and add a rejection ``reason``.

    The reason is null for valid lines. Otherwise it is the first that applies of ``unknown_feed``,
    ``too_few_fields``, ``bad_id`` and ``bad_time``. Supports batch and streaming DataFrames.
    """
    reason = lit("unknown_feed")
    for feed in FEED_FIELDS:
        reason = when(col("feed") == feed, _rejection_reason(feed)).otherwise(reason)
    return lines.withColumn("reason", with_pushdown_barrier(reason))


def with_typed_fields(validated_lines: DataFrame, feed: str) -> DataFrame:
    """Add typed columns to the validated lines of one feed. Empty strings become null."""
    field_names = FEED_FIELDS[feed]
    fields = when(isnull("reason"), split("line", ",", len(field_names) + 1))
    typed_columns = {
        name: _cast_field(name, get("_fields", index))
        for index, name in enumerate(field_names)
    }
    return (
        validated_lines.withColumn("_fields", with_pushdown_barrier(fields))
        .withColumns(typed_columns)
        .drop("_fields")
    )


def parse_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's lines into typed columns. Invalid lines get nulls and a ``reason``."""
    return with_typed_fields(
        lines.withColumn("reason", with_pushdown_barrier(_rejection_reason(feed))), feed
    )


def format_feed_lines(events: DataFrame, feed: str) -> DataFrame:
    """Serialize each event to ``line``, setting ``reason`` if it cannot form a valid line."""
    field_names = FEED_FIELDS[feed]
    epoch_seconds = unix_seconds("ts")
    fields = [
        (epoch_seconds if name == "ts" else col(name)).cast("string")
        for name in field_names
    ]
    concatenated_text = concat_ws(
        "", *[name for name in field_names if name not in _NUMBER_PATTERNS]
    )
    reason = (
        when(~has(*[name for name in field_names if name in ID_BITS]), "bad_id")
        .when(~(has("ts") & epoch_seconds.between(0, MAX_EPOCH_SECONDS)), "bad_time")
        .when(concatenated_text.rlike("[,\r\n]"), "bad_text")
    )
    line = concat_ws(",", *[coalesce(field, lit("")) for field in fields])
    return events.withColumns({"line": line, "reason": reason})


def _rejection_reason(feed: str) -> Column:
    def matches(patterns: Mapping[str, str]) -> Column:
        # Atomic groups prevent backtracking into earlier fields when a field fails to match.
        field_patterns = [
            rf"(?>{patterns.get(name, '[^,]*')}(?![^,]))" for name in FEED_FIELDS[feed]
        ]
        return rlike("line", lit(r"\A" + ",".join(field_patterns)))

    return (
        when(matches(_NUMBER_PATTERNS), None)
        .when(matches(_ID_PATTERNS), "bad_time")
        .when(matches({}), "bad_id")
        .otherwise("too_few_fields")
    )


def _cast_field(name: str, raw_value: Column) -> Column:
    if name in ID_BITS:
        return raw_value.cast("bigint" if ID_BITS[name] == 64 else "int")
    return (
        timestamp_seconds(raw_value.cast("bigint"))
        if name == "ts"
        else null_if_empty(raw_value)
    )
