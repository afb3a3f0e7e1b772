"""Run Structured Streaming queries over a backlog or live input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tillstream.functions.time import to_interval_string
from tillstream.session import session_settings
from tillstream.sources.files import FilePath
from tillstream.sources.text_files import SPLIT_COLUMN, number_lines
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.output import Output

END_OF_INPUT_MARKER = "_end_of_input"
# Relative to a job's output: its own checkpoint, or a pointer to the shared stream that holds it.
OWN_POSITION = "_checkpoint/batches"
SHARED_POSITION = "_checkpoint/shared"

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keep operator state off-heap. Applied unless the session configures its own provider.
ROCKSDB_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """How a streaming job consumes its input. By default it processes available data, then stops.

    Attributes:
        follow: Run continuously, polling for new input at this trigger interval.
        drain: Treat the input as complete, closing all windows and expiring all timeouts. Data
            that arrives in a later run is late.
        live: Make the feed jobs treat pending input as if it arrived line by line. Otherwise it
            is a backlog, and only data that arrives while following is live.
        input_format: ``parquet`` for a line table, or ``text`` for plain text files. Jobs that
            read typed events always read Parquet.
        strict: Fail on the first malformed line or record instead of quarantining it.
        shared: Only register the job with this stream, which runs it later. See
            :class:`SharedStream`.
    """

    follow: timedelta | None = None
    drain: bool = False
    live: bool = False
    input_format: str = "parquet"
    strict: bool = False
    shared: SharedStream | None = None

    def __post_init__(self) -> None:
        if self.drain and self.follow is not None:
            raise ValueError("a job cannot both follow its input and drain it")
        if self.input_format not in ("parquet", "text"):
            raise ValueError(
                f"input_format must be parquet or text, got {self.input_format!r}"
            )


CATCH_UP = Run()
DRAIN = Run(drain=True)


class StreamJob:
    """One or more streaming queries that write to the same output directory.

    Spark has no end-of-input signal. To drain, the job creates a marker file that its queries
    read as a second source, so the end of input is an ordinary, checkpointed micro-batch.
    """

    def __init__(self, spark: SparkSession, output: str, run: Run):
        self.output = Output(spark, output)
        self._spark = spark
        self._run = run
        self._checkpoints = self.output.folder / "_checkpoint"
        self._markers = self.output.folder / "_checkpoint" / "end_of_input"
        self._writers: list[DataStreamWriter] = []

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process: Callable[[MicroBatch], object],
        extra_outputs: Sequence[Output] = (),
    ) -> None:
        """Register the job's single query that calls ``process`` on each micro-batch.

        ``extra_outputs`` are additional outputs where ``process`` saves state between batches.
        """
        created_state_dirs: dict[int, list[FilePath]] = {}
        batch_counter = count()
        is_marker = isnotnull(END_OF_INPUT_MARKER)

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The previous batch is committed by now, so its input state is safe to delete.
            for state_dir in created_state_dirs.pop(batch_id - 2, []):
                state_dir.delete()
            state_dirs = [
                output.handed_on(batch_id) for output in (self.output, *extra_outputs)
            ]
            created_state_dirs[batch_id] = [
                state_dir for state_dir in state_dirs if not state_dir.exists()
            ]
            is_final = (self._markers / "marker").exists() and bool(
                batch_df.filter(is_marker).take(1)
            )
            events = batch_df.filter(~is_marker).drop(END_OF_INPUT_MARKER)
            is_following = next(batch_counter) > 0 and self._run.follow is not None
            with MicroBatch(
                self.output, batch_id, events, is_final, self._run.live or is_following
            ) as batch:
                if SPLIT_COLUMN in batch_df.columns:
                    _advance_line_sequence(batch)
                process(batch)

        # Put the marker first in the union, so that checking for it does not scan the input.
        marked_df = self._end_marker().unionByName(stream_df, allowMissingColumns=True)
        self._add("batches", marked_df.writeStream.foreachBatch(handle_batch))

    def write(
        self, table: str, results_df: DataFrame, keys: Sequence[str] = ()
    ) -> None:
        """Append a stateful stream's final rows to ``table``, or upsert its updates by ``keys``."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with MicroBatch(self.output, batch_id, batch_df) as batch:
                batch.upsert(table, batch_df, keys)

        output_mode = "update" if keys else "append"
        self._add(
            table,
            results_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        )

    def run(self) -> Output:
        """Run the queries until the input is exhausted or, when following, until stopped."""
        if self._run.drain:
            (self._markers / "marker").write_text_once("end")
        self._run_queries()
        return self.output

    def _end_marker(self) -> DataFrame:
        self._markers.make_folder()
        markers_df = self._spark.readStream.text(str(self._markers))
        return markers_df.select(col("value").alias(END_OF_INPUT_MARKER))

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        if self._run.follow is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self._run.follow))
        self._writers.append(
            writer.option("checkpointLocation", str(self._checkpoints / name))
        )

    def _run_queries(self) -> None:
        active_queries = []
        try:
            with _use_rocksdb_by_default(self._spark):
                for writer in self._writers:
                    active_queries.append(writer.start())
            while active_queries:
                # Poll round-robin so that a failure in any query is raised and stops the others.
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


class SharedStream:
    """A single query that fans out to several jobs, so their common input is read only once.

    Call each job with ``run=shared.joining``, then call :meth:`run`. Each job writes to its own
    output as usual. They share a checkpoint under ``path``, so they can only be resumed together.
    """

    def __init__(self, path: str, run: Run = CATCH_UP):
        self._folder = path
        self._run = run
        self._stream: DataFrame | None = None
        self._jobs: dict[Output, Callable[[MicroBatch], object]] = {}

    @property
    def joining(self) -> Run:
        """The run configuration that registers a job with this stream."""
        return replace(self._run, shared=self)

    def join(
        self,
        stream_df: DataFrame,
        process: Callable[[MicroBatch], object],
        output: Output,
    ) -> Output:
        """Register ``process`` to be called on each micro-batch of ``stream_df``."""
        if self._stream is not None and not self._stream.sameSemantics(stream_df):
            raise ValueError(
                f"{output.folder} has another input than the jobs of {self._folder}"
            )
        (output.folder / SHARED_POSITION).write_text_once(self._folder)
        self._stream, self._jobs[output] = stream_df, process
        return output

    def run(self) -> None:
        """Run all registered jobs."""
        if self._stream is not None:
            stream_job = StreamJob(self._stream.sparkSession, self._folder, self._run)
            stream_job.for_each_batch(self._stream, self._process, list(self._jobs))
            stream_job.run()

    def _process(self, batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        for output, process in self._jobs.items():
            with MicroBatch(
                output, batch.number, batch_df, batch.final, batch.live, batch
            ) as job_batch:
                process(job_batch)


def run_batches(
    stream_df: DataFrame, process: Callable[[MicroBatch], object], output: str, run: Run
) -> Output:
    """Run a job that calls ``process`` on each micro-batch of ``stream_df``."""
    job = StreamJob(stream_df.sparkSession, output, run)
    # A job that started standalone has different batch boundaries, so it must stay standalone.
    if run.shared is not None and not (job.output.folder / OWN_POSITION).exists():
        return run.shared.join(stream_df, process, job.output)
    if (pointer_file := job.output.folder / SHARED_POSITION).exists():
        raise ValueError(
            f"{output} can only be resumed with the shared stream {pointer_file.read_text()}"
        )
    job.for_each_batch(stream_df, process)
    return job.run()


def _advance_line_sequence(batch: MicroBatch) -> None:
    first_seq = batch.recall("next_seq", at_first=0)
    batch.rows = number_lines(batch.rows, first_seq)
    batch.remember("next_seq", first_seq + batch.rows.count())


@contextmanager
def _use_rocksdb_by_default(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB defaults temporarily, since a query copies the session config on start."""
    with _SETTINGS_LOCK:
        missing_settings = {
            name: value
            for name, value in ROCKSDB_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with session_settings(
            spark,
            missing_settings if STATE_STORE_PROVIDER_KEY in missing_settings else {},
        ):
            yield
