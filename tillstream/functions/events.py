"""Null-safe predicates for the typed event logs. String comparisons are exact."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit

from tillstream.functions.text import equals


def has(*columns: str) -> Column:
    """Check that all ``columns`` are non-null, in a form that allows Parquet predicate pushdown."""
    return reduce(and_, map(isnotnull, columns)) if columns else lit(True)


def is_item_view() -> Column:
    """Match item view events."""
    return equals("behavior", "pv")


def is_favorite() -> Column:
    """Match add-to-favorites events."""
    return equals("behavior", "fav")


def is_cart() -> Column:
    """Match add-to-cart events."""
    return equals("behavior", "cart")


def is_purchase() -> Column:
    """Match purchase events."""
    return equals("behavior", "buy")


def is_login_failure() -> Column:
    """Match failed logins. Any other event type, including null, is not a failure."""
    return equals("event_type", "fail")


def is_login_success() -> Column:
    """Match successful logins."""
    return equals("event_type", "success")


def is_order_created() -> Column:
    """Match order creation events."""
    return equals("event_type", "create")


def is_order_paid() -> Column:
    """Match order payment events."""
    return equals("event_type", "pay")
