"""Parser for access log lines such as ``192.0.2.10 - - 13/03/2025:11:26:21 +0000 GET /cart``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    get,
    isnull,
    lit,
    split,
    substring,
    try_make_timestamp,
    when,
)

from tillstream.functions.text import with_pushdown_barrier, null_if_empty

# Index of each field after splitting a line on single spaces.
FIELD_POSITIONS = {"ip": 0, "user_id": 1, "ts": 3, "http_method": 5, "url": 6}
# dd/MM/yyyy:HH:mm:ss, for the years 1970 to 2099.
TIME_PATTERN = r"\A\d\d/\d\d/(19[7-9]\d|20\d\d):([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# Start and length of the year, month, day, hour, minute and second in that format.
TIME_PART_SPANS = ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2))


def parse_access_lines(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse ``line`` into typed columns and add a rejection ``reason``, null for valid lines.

    The reasons are ``too_few_fields`` and ``bad_time``. Timestamps are parsed in ``time_zone``,
    ignoring the offset in the line. Empty strings become null. Supports batch and streaming
    DataFrames.
    """
    fields = split("line", " ", max(FIELD_POSITIONS.values()) + 2)
    raw_fields = {
        name: get("_fields", index) for name, index in FIELD_POSITIONS.items()
    }
    typed_columns = [
        (
            with_pushdown_barrier(_parse_timestamp(raw_value, time_zone))
            if name == "ts"
            else null_if_empty(raw_value)
        ).alias(name)
        for name, raw_value in raw_fields.items()
    ]
    parsed = lines.withColumn("_fields", with_pushdown_barrier(fields)).select(
        "*", *typed_columns
    )
    reason = when(isnull(raw_fields["url"]), "too_few_fields").when(
        isnull("ts"), "bad_time"
    )
    return parsed.withColumn("reason", reason).drop("_fields")


def _parse_timestamp(raw_value: Column, time_zone: str) -> Column:
    parts = [
        substring(raw_value, start, length).cast("int")
        for start, length in TIME_PART_SPANS
    ]
    return when(
        raw_value.rlike(TIME_PATTERN), try_make_timestamp(*parts, lit(time_zone))
    )
