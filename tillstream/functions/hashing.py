"""Hashing of ids to offsets in a visitor bitmap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import reverse, substring

HASH_MULTIPLIER = 61
MAX_BITS = 2**48
_MAX_ID_LENGTH = len(str(-(2**63)))


def bitmap_offset(identifier: Column, bits: int) -> Column:
    """Hash the decimal string of an integer id to an offset from 0 to ``bits - 1``.

    Uses a polynomial hash of the character codes with base ``HASH_MULTIPLIER``. It is written as
    a sum with precomputed powers, which compiles to straight-line code and cannot overflow.
    """
    if not 0 < bits <= MAX_BITS:
        raise ValueError(f"bits must lie between 1 and {MAX_BITS}, got {bits}")
    reversed_id = reverse(identifier.cast("string"))
    terms = [
        F.ascii(substring(reversed_id, power + 1, 1)).cast("bigint")
        * pow(HASH_MULTIPLIER, power, bits)
        for power in range(_MAX_ID_LENGTH)
    ]
    return sum(terms[1:], terms[0]) % bits
