"""Helpers for running vectorized code on executors, in chunks that limit worker memory use."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillstream
from tillstream.llm.arrays import lengths_to_offsets
from tillstream.plans.lineage import new_scratch_path
from tillstream.sources.files import FilePath

# The working set is a few dozen times the input, and processing is fastest if it fits in CPU cache.
CHUNK_SIZE = 1 << 19
# Several copies of each Arrow batch are held off-heap. Spark's default batch size is 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Columns = Mapping[str, Any]

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences in a text column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``input_col``.

    Existing columns with the same names are replaced. Only ``input_col`` is sent to Python.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in _iter_chunk_slices(batch, chunk_size):
                yield _to_record_batch(
                    compute(batch[chunk_slice]), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    computed = arrow_udf(evaluate, spark_schema).asNondeterministic()(input_col)
    temp_col = unique_column_name(df, "computed")
    new_columns = {name: col(temp_col)[name] for name in spark_schema.names}
    return df.withColumn(temp_col, computed).withColumns(new_columns).drop(temp_col)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's record batches to any number of rows matching ``schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(evaluate, schema)


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Map each chunk of rows to any number of rows matching ``schema``."""

    def transform_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(transform, iter_row_chunks(batches, chunk_size))

    return map_batches(df, transform_chunks, schema)


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``chunk_size`` bytes or list elements."""
    for batch in batches:
        for chunk_slice in _iter_chunk_slices(batch.to_struct_array(), chunk_size):
            yield batch[chunk_slice]


def _iter_chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Yield row slices of about ``chunk_size`` bytes or list elements. Rows are never split."""
    chunk_ids = lengths_to_offsets(_row_sizes(values) + 1)[:-1] // chunk_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def _row_sizes(values: pa.Array) -> np.ndarray:
    if isinstance(values, pa.StructArray):
        return sum(map(_row_sizes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with this narrow DataFrame as the build side, at any input size.

    The probe side, such as the document texts, is then streamed without a sort or broadcast.
    """
    return df.hint("shuffle_hash")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def _release_memory() -> None:
    """Release unused Arrow memory, since reused workers would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set a small Arrow batch size unless one is already configured."""
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(tillstream.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = FilePath(spark, new_scratch_path(spark, "code") + ".zip")
        zip_path.write_once(buffer.getvalue())
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)
