"""Validation and comparison helpers for raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, equal_null, explode, lit, when


def integer_pattern(min_value: int, max_value: int) -> str:
    """Build a regex that matches an optionally signed ASCII integer in the inclusive range.

    The range must include 0. A cast is no substitute, as it also accepts padded numbers.
    """
    return rf"(?:\+?{_digits_up_to_pattern(max_value)}|-{_digits_up_to_pattern(-min_value)})"


def _digits_up_to_pattern(limit: int) -> str:
    """Build a regex that matches the integers from 0 to ``limit``, allowing leading zeros.

    A match has fewer digits than ``limit``, a smaller digit after a common prefix, or equals it.
    """
    digits = str(limit)
    shorter_patterns = [f"[0-9]{{1,{len(digits) - 1}}}"] if len(digits) > 1 else []
    prefix_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([*shorter_patterns, *prefix_patterns, digits])})"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown cannot copy it into each filter."""
    return explode(array(value))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def equals(name: str, value: str) -> Column:
    """Compare column ``name`` to ``value`` with null-safe equality, so that nulls yield false."""
    return equal_null(name, lit(value))
