"""Detect skewed keys that have too many rows for one task, using a sample of bounded size.

The sample only affects how rows are distributed across tasks. Results never depend on it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    lpad,
    split,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType, TimestampType

MIN_SLICE_ROWS_SETTING = "spark.tillstream.minSliceRows"
# About 1 MB of events. Adaptive query execution would coalesce anything smaller.
DEFAULT_MIN_SLICE_ROWS = 20_000
TYPICAL_ROW_BYTES = 50
# Use several slices per shuffle partition to smooth out uneven hash distribution.
SLICES_PER_PARTITION = 4
# The product of these two bounds the expected sample size, at under 100 bytes per row.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class KeySlices:
    """Range boundaries that split each skewed key's rows, by ``order``, into similar-sized slices.

    The constructor counts ``df`` unless ``count`` is given, and samples the key and order columns
    if there are enough rows to split.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        count: int | None = None,
    ):
        self._has_keys = bool(keys)
        # Cast first: hashes depend on the data type, which may differ for the key in another table.
        typed_keys = [col(name).try_cast(df.schema[name].dataType) for name in keys]
        self._key_hash = xxhash64(*typed_keys) if keys else lit(0).cast("bigint")
        sort_cols = [self._key_hash, *_order_columns_as_integers(df, order)]
        self._position = concat(*map(_to_sortable_string, sort_cols))
        row_count = df.count() if count is None else count
        boundaries = _sample_slice_boundaries(
            df, self._key_hash, self._position, row_count
        )
        self._cuts = [position for _, position in boundaries]
        self._cuts_per_key = Counter(key_hash for key_hash, _ in boundaries)

    @property
    def most_slices(self) -> int:
        """The maximum number of slices for any key; 1 if no key needs splitting."""
        return max(self._cuts_per_key.values(), default=0) + 1

    def is_busy(self) -> Column:
        """Return whether a row's key is skewed (has multiple slices). Always true without keys."""
        return (
            self._key_hash.isin(list(self._cuts_per_key))
            if self._has_keys
            else lit(True)
        )

    def salt_count(self) -> Column:
        """Return the salt count for a row's key: its slice count, rounded up to a power of two."""
        keys_by_count = defaultdict(list)
        for key_hash, num_boundaries in self._cuts_per_key.items():
            keys_by_count[2 ** num_boundaries.bit_length()].append(key_hash)
        cases = [
            when(self._key_hash.isin(keys), count)
            for count, keys in keys_by_count.items()
        ]
        return coalesce(*cases, lit(1)).cast("bigint")

    def with_slice(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add a slice ID that is non-decreasing in each key's sort order; null for non-skewed keys.

        The ID is the number of boundaries at or before the row, found by binary search. The search
        is a single higher-order function, so plan size does not grow with the number of boundaries.
        """
        boundaries = split(lit(",".join(self._cuts)), ",")
        strides = [
            2**power for power in reversed(range(max(1, len(self._cuts).bit_length())))
        ]

        def search_step(acc: Column, stride: Column) -> Column:
            candidate = acc + stride
            return when(
                get(boundaries, candidate - 1) <= col("_position"), candidate
            ).otherwise(acc)

        slice_id = when(
            isnotnull("_position"), aggregate(lit(strides), lit(0), search_step)
        )
        with_position = df.withColumn("_position", when(self.is_busy(), self._position))
        return with_position.withColumn(col_name, slice_id).drop("_position")


def _order_columns_as_integers(df: DataFrame, order: Sequence[str]) -> list[Column]:
    """Convert order columns to integers, nulls first, stopping at the first unsupported type."""
    int_cols = []
    for name in order:
        data_type = df.schema[name].dataType
        if isinstance(data_type, TimestampType):
            int_cols.append(unix_micros(name))
        elif isinstance(data_type, (IntegralType, BooleanType)):
            int_cols.append(col(name).cast("bigint"))
        else:
            break
    return [coalesce(column, lit(-(2**63))) for column in int_cols]


def _to_sortable_string(number: Column) -> Column:
    """Encode a number as 16 order-preserving hex digits, which compare faster than a struct."""
    return lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")


def _get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum, or else the default capped by the advisory partition size."""
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    ).lower()
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", advisory_size).groups()
    rows_per_partition = (
        int(number) * 1024 ** "bkmgtp".index(unit or "b") // TYPICAL_ROW_BYTES
    )
    default = max(1, min(DEFAULT_MIN_SLICE_ROWS, rows_per_partition))
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(default)))


def _sample_slice_boundaries(
    df: DataFrame, key_hash: Column, position: Column, row_count: int
) -> list[tuple[int, str]]:
    """Sample ``(key_hash, position)`` boundaries spaced about one slice apart within each key."""
    spark = df.sparkSession
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    rows_per_slice = max(_get_min_slice_rows(spark), math.ceil(row_count / num_slices))
    if row_count <= rows_per_slice:
        return []
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = (
        df.sample(stride / rows_per_slice, seed=0).select(key_hash, position).collect()
    )
    by_key = groupby(sorted(map(tuple, sample)), key=itemgetter(0))
    return [
        boundary
        for _, key_sample in by_key
        for boundary in list(key_sample)[stride::stride]
    ]
