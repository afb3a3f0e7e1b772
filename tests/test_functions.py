"""Tests for time arithmetic, integer regex patterns and the bitmap hash."""

from __future__ import annotations

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.building import frame, collect_sorted_rows
from tillstream.functions.hashing import bitmap_offset
from tillstream.functions.text import integer_pattern
from tillstream.functions.time import (
    DAY,
    HOUR,
    local_date,
    period_end,
    shift_timestamp,
    utc_date,
    format_utc_timestamp,
)

DAY_BEFORE_CLOCK_CHANGE = 1_741_435_200


@given(
    st.integers(-(2**63), 0), st.integers(0, 2**63), st.integers(), st.integers(0, 3)
)
def test_integer_pattern_accepts_exactly_its_range(
    min_value, max_value, random_value, leading_zeros
):
    pattern = re.compile(integer_pattern(min_value, max_value))
    for value in [
        random_value,
        *(bound + delta for bound in (min_value, max_value) for delta in (-1, 0, 1)),
    ]:
        text = f"{'-' if value < 0 else '+'}{'0' * leading_zeros}{abs(value)}"
        assert bool(pattern.fullmatch(text)) == (min_value <= value <= max_value)


@pytest.mark.parametrize("text", ["", "-", " 1", "1 ", "1.0", "1e1", "+-1", "٧"])
def test_integer_pattern_rejects_malformed_input(text):
    assert not re.fullmatch(integer_pattern(-100, 100), text)


def test_periods_are_aligned_before_and_after_epoch(spark):
    df = frame(spark, "ts timestamp", [(-0.5,), (0,), (3599.5,), (3600,)])
    assert collect_sorted_rows(
        df.withColumns({"end": period_end("ts", HOUR), "day": utc_date("ts")})
    ) == [
        (-0.5, 0, date(1969, 12, 31)),
        (0, 3600, date(1970, 1, 1)),
        (3599.5, 3600, date(1970, 1, 1)),
        (3600, 7200, date(1970, 1, 1)),
    ]


def test_local_day_begins_at_local_midnight(spark):
    df = frame(spark, "ts timestamp", [(57_599,), (57_600,)])
    days = df.select(local_date("ts", "+08:00").alias("day"))
    assert collect_sorted_rows(days) == [(date(1970, 1, 1),), (date(1970, 1, 2),)]


def test_day_shift_is_24_hours_across_dst_transition(spark):
    df = frame(spark, "ts timestamp", [(DAY_BEFORE_CLOCK_CHANGE,)])
    shifted = df.select(shift_timestamp("ts", DAY).alias("ts"))
    assert collect_sorted_rows(shifted) == [(DAY_BEFORE_CLOCK_CHANGE + 86_400,)]


def test_timestamps_are_formatted_in_utc_with_fractional_seconds(spark):
    formatted = frame(spark, "ts timestamp", [(60,), (60.25,)]).select(
        format_utc_timestamp("ts").alias("text")
    )
    assert collect_sorted_rows(formatted) == [
        ("1970-01-01 00:01:00.0",),
        ("1970-01-01 00:01:00.25",),
    ]


def test_bitmap_offsets_of_known_ids(spark):
    ids = frame(spark, "id bigint", [(0,), (7,), (149,), (1_000_000,)])
    offsets = ids.select(bitmap_offset(col("id"), 2**29).alias("offset"))
    assert collect_sorted_rows(offsets) == [(48,), (55,), (185_558,), (8_554_729,)]


@pytest.mark.parametrize("bits", [1, 64, 1_000, 2**48])
def test_bitmap_offset_matches_reference_polynomial_hash(spark, bits):
    ids = frame(spark, "id bigint", [(-(2**63),), (-5,), (23,), (2**63 - 1,)])
    for identifier, offset in collect_sorted_rows(
        ids.withColumn("offset", bitmap_offset(col("id"), bits))
    ):
        expected = 0
        for character in str(identifier):
            expected = (expected * 61 + ord(character)) % bits
        assert offset == expected
