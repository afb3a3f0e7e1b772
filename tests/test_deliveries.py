"""Check that file ingestion jobs load each file exactly once, regardless of batching or failures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.building import frame, collect_sorted_rows
from tests.comparing import assert_tables_equal, run_duckdb_sql
from tests.concurrency import submit_test_cases
from tillstream.ingest.loading import (
    land_text_files,
    load_feeds_strictly,
    merge_rotated_logs,
)
from tillstream.items.deliveries import update_item_days, update_ranking_changelog
from tillstream.plain_sql import load_plain_sql
from tillstream.sources.tables import SCHEMAS, table_path
from tillstream.sources.text_files import to_line_table, number_lines
from tillstream.streaming.deliveries import LineTableSource, process_new_files

JOBS = {
    "strict_file_load": (load_feeds_strictly, "load_log"),
    "incremental_item_daily": (update_item_days, "item_days"),
    "hot_items_changelog": (update_ranking_changelog, "changelog"),
}


def make_behavior_line_table(spark, **line_by_file: str):
    rows = [
        (seq, "behavior", file_name, line)
        for seq, (file_name, line) in enumerate(line_by_file.items())
    ]
    return LineTableSource(frame(spark, SCHEMAS["feed_lines"], rows))


@pytest.fixture(scope="module")
def redelivered(request, spark, odd_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    subset_path = str(root / "some.parquet")
    full_path = table_path(odd_folder, "feed_lines")
    pq.write_table(
        run_duckdb_sql(odd_folder, "FROM feed_lines WHERE file_name < 'part-20'"),
        subset_path,
    )

    def run_with_redelivery(name: str):
        job, table = JOBS[name]
        for source_path in (subset_path, full_path, full_path):
            tables = job(spark, source_path, str(root / name))
        return tables.read(table).toArrow()

    yield from submit_test_cases(request, run_with_redelivery)


@pytest.mark.parametrize("name", JOBS)
def test_file_redelivery_is_idempotent(redelivered, odd_folder, name):
    assert_tables_equal(
        redelivered[name].result(), run_duckdb_sql(odd_folder, load_plain_sql(name))
    )


def test_late_record_rewrites_only_its_day_partition(spark, tmp_path):
    source_dir = tmp_path / "lines"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()
    for file_name, text in [
        ("a.csv", "1,5,1,pv,0\n1,5,1,pv,86400\n"),
        ("b.csv", "1,5,1,pv,9\n"),
    ]:
        (source_dir / file_name).write_text(text)
        tables = update_item_days(
            spark, str(source_dir), output_dir, input_format="text"
        )
    assert collect_sorted_rows(tables.read("item_days"), "pv", "uv") == [(1, 1), (2, 1)]
    rewritten_partitions = (tmp_path / "out" / "item_days" / "batch=1").glob(
        "event_day=*"
    )
    assert [partition.name for partition in rewritten_partitions] == [
        "event_day=1970-01-01"
    ]


def test_interrupted_batch_is_retried_with_its_original_files(spark, tmp_path):
    def copy_batch(batch):
        batch.append("copy", batch.rows)

    def copy_batch_and_fail(batch):
        copy_batch(batch)
        raise OSError("power cut")

    with pytest.raises(OSError, match="power cut"):
        process_new_files(
            make_behavior_line_table(spark, b="x"), copy_batch_and_fail, str(tmp_path)
        )
    with pytest.raises(ValueError, match="interrupted run"):
        process_new_files(
            make_behavior_line_table(spark, a="y"), copy_batch, str(tmp_path)
        )
    tables = process_new_files(
        make_behavior_line_table(spark, a="y", b="x"), copy_batch, str(tmp_path)
    )
    assert collect_sorted_rows(tables.versions("copy"), "batch", "line") == [
        (0, "x"),
        (1, "y"),
    ]


@pytest.fixture(scope="module")
def namesakes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("namesakes")

    def load_files_incrementally(name: str):
        (job, table), source_dir = JOBS[name], root / f"{name} in"
        for item_id in (1, 2):
            feed_dir = source_dir / f"d{item_id}" / "behavior"
            feed_dir.mkdir(parents=True)
            (feed_dir / "part-0.csv").write_text(f"1,{item_id},1,pv,0\n")
            tables = job(spark, str(source_dir), str(root / name), input_format="text")
        return tables.read(table)

    yield from submit_test_cases(request, load_files_incrementally)


@pytest.mark.parametrize("name", JOBS)
def test_loads_files_with_same_name_in_different_directories(namesakes, name):
    result_df = namesakes[name].result()
    if "file_name" in result_df.columns:
        expected_paths = {("d1/behavior/part-0.csv",), ("d2/behavior/part-0.csv",)}
        assert set(collect_sorted_rows(result_df, "file_name")) == expected_paths
    else:
        assert collect_sorted_rows(result_df, "item_id") == [(1,), (2,)]


@pytest.mark.parametrize("per_file", [False, True])
def test_no_lines_are_lost_when_input_splits_change_between_scans(
    spark, tmp_path, per_file
):
    (tmp_path / "log").write_text("".join(f"{i}\n" for i in range(20_000)))
    session = spark.newSession()
    source_dir = str(tmp_path)
    session.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    numbered_df = number_lines(
        to_line_table(session.read.text(source_dir), source_dir), per_file=per_file
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "21000")
    assert collect_sorted_rows(numbered_df, "seq", "line") == [
        (i, str(i)) for i in range(20_000)
    ]


def test_landing_reads_each_file_once_and_handles_special_characters_in_paths(
    spark, tmp_path
):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    special_dir = "b [1]+%20{x,y}/ü=1"
    source_dir.mkdir()
    assert land_text_files(spark, str(source_dir), output_dir).read("lines").isEmpty()
    for files in (
        {"a/1.log": "x\n\n x \n"},
        {"a/2.log": "y", f"{special_dir}/1.log": "x\n"},
        {},
    ):
        for path, text in files.items():
            (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (source_dir / path).write_text(text)
        tables = land_text_files(spark, str(source_dir), output_dir)
        # Write an invalid checksum file so that any later read of the first log fails.
        (source_dir / "a" / ".1.log.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    assert collect_sorted_rows(tables.read("load_log")) == [
        ("a/1.log", 3),
        ("a/2.log", 1),
        (f"{special_dir}/1.log", 1),
    ]
    expected_lines = [
        ("a", 1, "x"),
        ("a", 2, ""),
        ("a", 3, " x "),
        ("a", 4, "y"),
        (special_dir, 1, "x"),
    ]
    assert collect_sorted_rows(merge_rotated_logs(tables)) == expected_lines
