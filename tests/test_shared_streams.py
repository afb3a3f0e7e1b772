"""Tests that jobs sharing a stream read it once and write the same output as standalone runs."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf
from pyspark.sql.streaming import DataStreamWriter

from tests.building import make_arrow_table, collect_sorted_rows
from tillstream.ingest.late_rows import replay_live
from tillstream.logins.jobs import login_pairs, login_streaks
from tillstream.sources.tables import SCHEMAS, table_path
from tillstream.streaming import late_lines
from tillstream.streaming.inputs import read_line_stream
from tillstream.streaming.output import LAYOUT_FILE, Output
from tillstream.streaming.runner import Run, SharedStream, run_batches
from tillstream.traffic.jobs import page_views

LIVE_RUN = Run(live=True)
JOBS = (login_pairs, login_streaks)


def failures(*timestamps: int) -> list[str]:
    # Synthetic test data.
    return [f"1,192.0.2.1,fail,{ts}" for ts in timestamps]


def deliver(
    source: Path, first_seq: int, lines: list[str | None], copies: int = 1
) -> str:
    source.mkdir(exist_ok=True)
    rows = [
        (seq, "login", "file", line) for seq, line in enumerate(lines, first_seq)
    ] * copies
    pq.write_table(
        make_arrow_table(SCHEMAS["feed_lines"], rows), source / f"{first_seq}.parquet"
    )
    return str(source)


def run_on_shared_stream(spark, source: str, output_dir: Path, jobs=JOBS) -> None:
    shared = SharedStream(str(output_dir / "_stream"), LIVE_RUN)
    for job in jobs:
        job(spark, source, str(output_dir / job.__name__), run=shared.joining)
    shared.run()


def read_output_tables(spark, output_dir: Path) -> dict[tuple[str, str], list[tuple]]:
    job_tables = [
        layout.parts[-3:-1] for layout in output_dir.glob(f"*/*/{LAYOUT_FILE}")
    ]
    return {
        (job, table): collect_sorted_rows(
            Output(spark, str(output_dir / job)).versions(table)
        )
        for job, table in job_tables
    }


def test_replay_shares_stream_and_clock_between_jobs_with_same_feeds(
    spark, odd_folder, tmp_path
):
    original_start = DataStreamWriter.start
    with (
        patch.object(
            DataStreamWriter, "start", autospec=True, side_effect=original_start
        ) as start_spy,
        patch.object(
            late_lines, "with_clock", wraps=late_lines.with_clock
        ) as clock_spy,
    ):
        late = replay_live(spark, table_path(odd_folder, "feed_lines"), str(tmp_path))
    assert (start_spy.call_count, clock_spy.call_count) == (5, 5)
    assert late.select("job").distinct().count() == 12


def test_input_is_read_once_and_failed_job_recovers_without_duplicates(spark, tmp_path):
    source = deliver(tmp_path / "in", 0, failures(1, 2))
    read_count = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda seq: read_count.add(1) or seq, "bigint")
    stream = read_line_stream(spark, source, "login", LIVE_RUN).select(
        count_reads("seq").alias("seq")
    )

    def copy_batch(batch):
        batch.append("copies", batch.rows)

    def run_jobs(second_handler) -> list[list[tuple]]:
        shared = SharedStream(str(tmp_path / "_stream"))
        handlers = {
            str(tmp_path / "first"): copy_batch,
            str(tmp_path / "second"): second_handler,
        }
        outputs = [
            run_batches(stream, handlers[output_dir], output_dir, shared.joining)
            for output_dir in handlers
        ]
        shared.run()
        return [collect_sorted_rows(tables.read("copies")) for tables in outputs]

    assert run_jobs(copy_batch) == [[(0,), (1,)]] * 2 and read_count.value == 2
    deliver(tmp_path / "in", 2, failures(3))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_jobs(lambda batch: 1 / 0)
    deliver(tmp_path / "in", 3, failures(4))
    assert run_jobs(copy_batch) == [[(0,), (1,), (2,), (3,)]] * 2


def test_output_matches_standalone_runs_on_null_duplicate_and_empty_input(
    spark, tmp_path
):
    # The lines after the failures are intentionally malformed or incomplete.
    edge_case_lines = [*failures(10, 11, 12, 30, 1, 2), None, "", ",,,", "1,,,31"]
    for first_seq, lines in [
        (0, edge_case_lines),
        (20, []),
        (40, failures(5, 40, 41, 42, 60)),
    ]:
        source = deliver(tmp_path / "in", first_seq, lines, copies=2)
        run_on_shared_stream(spark, source, tmp_path / "together")
        for job in JOBS:
            job(spark, source, str(tmp_path / "alone" / job.__name__), run=LIVE_RUN)
    expected = read_output_tables(spark, tmp_path / "alone")
    assert len(expected) == 8 and all(expected.values())
    assert read_output_tables(spark, tmp_path / "together") == expected


def test_job_resumes_in_its_original_standalone_or_shared_mode(spark, tmp_path):
    source = deliver(tmp_path / "in", 0, failures(30, 1))
    login_pairs(spark, source, str(tmp_path / "login_pairs"), run=LIVE_RUN)
    run_on_shared_stream(spark, deliver(tmp_path / "in", 2, failures(2)), tmp_path)
    for job in JOBS:
        late = Output(spark, str(tmp_path / job.__name__)).read("late")
        assert collect_sorted_rows(late, "seq", "clock") == [(1, 30), (2, 30)]
    with pytest.raises(ValueError, match="shared stream"):
        login_streaks(spark, source, str(tmp_path / "login_streaks"), run=LIVE_RUN)


def test_jobs_with_different_feeds_cannot_share_stream(spark, tmp_path):
    with pytest.raises(ValueError, match="another input"):
        run_on_shared_stream(
            spark, deliver(tmp_path / "in", 0, []), tmp_path, [login_pairs, page_views]
        )
