"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tillstream.session import is_local, session_settings
from tillstream.sources.files import FilePath
from tillstream.sources.tables import write_table

# Without this setting, shuffle files stay on executor disks until garbage collection removes them.
EAGER_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_paths: ContextVar[list[FilePath]] = ContextVar("made_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, FilePath] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _get_context_checkpoint_dir(
        spark
    )
    app_id = spark.sparkContext.applicationId
    return f"{root.rstrip('/')}/tillstream-{app_id}/{label}-{uuid.uuid4().hex}"


def _get_context_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back to truncate its lineage.

    Unlike ``checkpoint()``, a Parquet table allows column pruning in later passes and gives the
    optimizer accurate size statistics instead of estimates that compound across iterations.
    """
    path = new_scratch_path(df.sparkSession, "step")
    return _register_materialized(write_table(df, path), path)


def _register_materialized(df: DataFrame, path: str) -> DataFrame:
    _materialized_paths[df] = FilePath(df.sparkSession, path)
    _scoped_paths.get([]).append(_materialized_paths[df])
    return df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _materialized_paths.pop(table).delete()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the values of the named aggregate ``metrics``."""
    # Avoid ``observe``: in Spark 4.1 it leaves the session unserializable, which breaks MLlib.
    materialized = materialize(df)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialized, materialized.agg(*agg_exprs).first().asDict()


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within the block."""
    created_paths: list[FilePath] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            path.delete()


def stores_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete intermediate data.

    Shuffle files are deleted after each step, and all intermediate tables once the result is
    written. Peak disk usage is then that of the largest step rather than the sum of all steps.
    """

    @wraps(steps)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "result")
        with temporary_results(), session_settings(
            df.sparkSession, EAGER_SHUFFLE_CLEANUP_SETTINGS
        ):
            materialized = write_table(steps(df, *args, **kwargs), path)
        return _register_materialized(materialized, path)

    return wrapper
