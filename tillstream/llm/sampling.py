"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod, struct, xxhash64

from tillstream.llm.batches import unique_column_name


def bounded_sample(
    df: DataFrame, key: Column | str, size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``size`` rows with distinct ``key`` from each group of the ``per`` columns.

    Keys are hashed into ``size`` buckets, and the minimum hash in each bucket is selected. The
    sample is therefore independent of partitioning, and duplicate keys count once. Only hashes are
    shuffled to find the minimums, and at most ``size`` of them per group are broadcast.
    """
    hash_col = unique_column_name(df, "draw")
    row = struct(*df.columns)
    hashed = df.withColumn(hash_col, xxhash64(key, *per))
    min_hashes = (
        hashed.groupBy(*per, pmod(hash_col, size))
        .agg(F.min(hash_col).alias(hash_col))
        .select(hash_col)
    )
    sampled = hashed.join(broadcast(min_hashes), hash_col, "left_semi")
    return sampled.groupBy(hash_col).agg(F.min(row).alias("row")).select("row.*")
