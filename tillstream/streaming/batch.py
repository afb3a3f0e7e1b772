"""Idempotent micro-batch processing for incremental jobs.

A batch writes to a staging directory and commits by renaming it, unless a previous attempt already
committed. Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillstream.operators.joins import salted_lookup_join
from tillstream.operators.ranking import diff_rows
from tillstream.plans.lineage import materialize, temporary_results
from tillstream.sources.files import FilePath
from tillstream.streaming.output import (
    DELETED_COLUMN,
    Output,
    TableLayout,
    get_latest_rows,
)

MAX_CONCURRENT_WRITES = 4

Result = TypeVar("Result")

logger = logging.getLogger(__name__)


class MicroBatch:
    """The input rows of one micro-batch, with access to the job's tables and state.

    A batch only reads data written by batches with a lower ``batch_id``, so a retry produces the
    same result. ``final`` marks the last batch of the input, and ``live`` treats even the first
    batch as live input. Jobs that share a stream run sequentially, each with its own batch whose
    ``parent`` is the stream's batch.

    Use it as a context manager. Writes run concurrently, and exiting the block waits for them.
    """

    def __init__(
        self,
        output: Output,
        batch_id: int,
        df: DataFrame,
        final: bool = False,
        live: bool = False,
        parent: MicroBatch | None = None,
    ):
        self.output = output
        self.number = batch_id
        self.rows = df
        self.final = final
        self.live = live
        self.handed_on = output.handed_on(batch_id)
        self._received = output.handed_on(batch_id - 1)
        self._part_of = parent
        self._computed: list[tuple[tuple, DataFrame, Any]] = []
        self._cleanup = ExitStack()
        self._writers = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: list[Future[DataFrame]] = []

    def __enter__(self) -> MicroBatch:
        logger.info("Starting batch %d of %s", self.number, self.output.folder)
        self._cleanup.enter_context(temporary_results())
        return self

    def __exit__(self, *_: object) -> None:
        with self._cleanup:
            self._writers.shutdown()
            for future in self._writes:
                future.result()

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends. Lost blocks are recomputed."""
        if df.is_cached:
            return df
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def once(self, func: Callable[..., Result], df: DataFrame, *args: Any) -> Result:
        """Return ``func(df, *args)``, memoized across all jobs that share this batch.

        A DataFrame result stays cached until the last of those jobs finishes.
        """
        if self._part_of is not None:
            return self._part_of.once(func, df, *args)
        for cache_key, input_df, result in self._computed:
            if cache_key == (func, args) and input_df.sameSemantics(df):
                return result
        result = func(df, *args)
        self._computed.append(((func, args), df, result))
        return self.cache(result) if isinstance(result, DataFrame) else result

    def declare(
        self, table: str, template_df: DataFrame, period: str | None = None
    ) -> None:
        """Register an append-only table's schema so it is readable without writing any rows."""
        TableLayout(template_df.schema, period=period).save(self.output.folder / table)

    def append(
        self, table: str, df: DataFrame, period: str | None = None
    ) -> Future[DataFrame]:
        """Append ``df`` to a table, optionally partitioned by a ``period`` column such as a date.

        The future resolves to the stored rows, which can be reused without recomputing them.
        """
        return self.upsert(table, df, (), period)

    def append_new(
        self, table: str, df: DataFrame, keys: Sequence[str], period: str | None = None
    ) -> Future[DataFrame]:
        """Append the rows whose ``keys`` are not yet in the table. ``df`` must be unique by key."""
        return self.append(table, self.unknown_to(table, df, keys), period)

    def unknown_to(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` were not in ``table`` before this batch."""
        if (existing_df := self.earlier(table, df, keys)) is None:
            return df
        existing_keys = existing_df.select(struct(*keys).alias("_known"))
        return df.join(existing_keys, struct(*keys) == col("_known"), "left_anti")

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], period: str | None = None
    ) -> Future[DataFrame]:
        """Like :meth:`append`, but ``df`` replaces all existing rows with the same ``keys``."""
        TableLayout(df.schema, keys, period).save(self.output.folder / table)
        return self._start(lambda: self._write(df, self._table_folder(table), period))

    def replace(
        self,
        table: str,
        old_df: DataFrame | None,
        new_df: DataFrame,
        keys: Sequence[str],
        period: str | None = None,
    ) -> Future[DataFrame]:
        """Replace ``old_df`` with ``new_df`` in a keyed table, writing only the changes."""
        if old_df is None:
            return self.upsert(
                table, new_df.withColumn(DELETED_COLUMN, lit(False)), keys, period
            )
        has_new_row = F.max("is_add").over(Window.partitionBy(*keys))
        changes_df = (
            diff_rows(old_df, new_df)
            .withColumn(DELETED_COLUMN, ~has_new_row)
            .filter(col("is_add") | col(DELETED_COLUMN))
        )
        return self.upsert(table, changes_df.drop("is_add"), keys, period)

    def route(self, df: DataFrame, **tables: Column) -> None:
        """Append each row to the first table whose condition it matches, in a single pass."""
        target_table = coalesce(
            *[when(condition, table) for table, condition in tables.items()]
        )
        with self._staged(
            df.withColumn("target", target_table), "target"
        ) as staging_dir:
            for table in tables:
                self.declare(table, df)
                _commit_staged(
                    staging_dir / f"target={table}", self._table_folder(table)
                )

    def history(self, table: str) -> DataFrame | None:
        """Return all rows previous batches wrote to ``table``, or ``None`` in the first batch."""
        if self.number == 0:
            return None
        return self.output.versions(table).filter(col("batch") < self.number)

    def earlier(
        self,
        table: str,
        probe_df: DataFrame,
        keys: Sequence[str],
        within: Column | None = None,
    ) -> DataFrame | None:
        """Look up the ``keys`` of ``probe_df`` in ``table`` as it was before this batch.

        Returns ``None`` in the first batch. Key matching is null-safe. Only rows matching the
        ``within`` predicate are read. By default, that is the partitions present in ``probe_df``.
        """
        if (history_df := self.history(table)) is None:
            return None
        layout = self.output.layout(table)
        join_key = struct(*keys).alias("_key")
        partition_cols = [layout.period] if layout.period and within is None else []
        # Once their size is known, Spark can broadcast a few keys instead of shuffling the table.
        lookup_keys = materialize(probe_df.select(join_key, *partition_cols).distinct())
        if partition_cols:
            partition_values = [
                value
                for (value,) in lookup_keys.select(layout.period).distinct().collect()
            ]
            within = col(layout.period).isin(partition_values)
        history_df = history_df if within is None else history_df.filter(within)
        matched_df = salted_lookup_join(
            history_df.select("*", join_key), lookup_keys, ["_key"], "left_semi"
        )
        return get_latest_rows(matched_df.drop("_key"), layout.keys)

    def with_earlier(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Union ``df`` with the existing rows of ``table`` that have the same ``keys``."""
        existing_df = self.earlier(table, df, keys)
        return df if existing_df is None else df.unionByName(existing_df)

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next batch."""
        self._start(lambda: self._write(df, self.handed_on / name))

    def carried(self, name: str) -> DataFrame | None:
        """Load the state rows saved by the previous batch, if any."""
        state_dir = self._received / name
        return (
            self.output.spark.read.parquet(str(state_dir))
            if state_dir.exists()
            else None
        )

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state rows saved by the previous batch."""
        state_df = self.carried(name)
        return df if state_df is None else df.unionByName(state_df)

    def remember(self, name: str, value: Any) -> None:
        """Save a small JSON-serializable value as state for the next batch."""
        (self.handed_on / f"{name}.json").write_text_once(json.dumps(value))

    def recall(self, name: str, at_first: Any) -> Any:
        """Return the value saved by the previous batch, or ``at_first`` in the first batch."""
        if self.number == 0:
            return at_first
        return json.loads((self._received / f"{name}.json").read_text())

    def _start(self, write_fn: Callable[[], DataFrame]) -> Future[DataFrame]:
        # The thread inherits the job group, so that stopping the query cancels the write.
        future = self._writers.submit(
            inheritable_thread_target(self.output.spark)(write_fn)
        )
        self._writes.append(future)
        return future

    def _write(
        self, df: DataFrame, target_dir: FilePath, period: str | None = None
    ) -> DataFrame:
        with self._staged(df, period) as staging_dir:
            _commit_staged(staging_dir, target_dir)
        return (
            self.output.spark.read.schema(df.schema)
            .parquet(str(target_dir))
            .select(*df.columns)
        )

    @contextmanager
    def _staged(self, df: DataFrame, partition_by: str | None) -> Iterator[FilePath]:
        staging_dir = self.output.folder / "_staging" / uuid.uuid4().hex
        try:
            df.write.parquet(str(staging_dir), partitionBy=partition_by)
            yield staging_dir
        finally:
            staging_dir.delete()

    def _table_folder(self, table: str) -> FilePath:
        return self.output.folder / table / f"batch={self.number}"


def _commit_staged(staging_dir: FilePath, target_dir: FilePath) -> None:
    if target_dir.exists():
        logger.info("Keeping %s from an earlier attempt", target_dir)
        return
    staging_dir.make_folder()
    staging_dir.move_to(target_dir)
    logger.info("Wrote %s", target_dir)
