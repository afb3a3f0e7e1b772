"""Helpers to create and collect small DataFrames, with timestamps given as epoch seconds."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a schema like ``a bigint, b string``. Timestamps are microseconds."""
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a schema string and rows."""
    df = spark.createDataFrame(
        make_arrow_table(schema.replace("timestamp", "double"), rows)
    )
    ts_cols = [
        field.split()[0] for field in schema.split(", ") if field.endswith("timestamp")
    ]
    return df.withColumns({name: timestamp_seconds(name) for name in ts_cols})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    casts = [
        col(name).cast(dtype.replace("timestamp", "double"))
        for name, dtype in selected_df.dtypes
    ]
    return in_order(map(tuple, selected_df.select(*casts).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
