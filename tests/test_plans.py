"""Tests for physical plan properties that matter on large inputs."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from tillstream import catalog
from tillstream.ads.cap import blacklist, add_click_numbers
from tillstream.ads.reports import LAST_DAY
from tillstream.operators.graphs import connected_components
from tillstream.plans.lineage import materialize, new_scratch_path, temporary_results
from tillstream.plans.skew import MIN_SLICE_ROWS_SETTING, KeySlices
from tillstream.sources.feeds import parse_feed_lines
from tillstream.sources.files import FilePath
from tillstream.sources.tables import read_table

QUERIES = catalog.queries()


@pytest.fixture
def plan(capsys):
    def explain_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a mock SparkSession on YARN, since tests cannot start a real cluster."""
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_item_ranking_prunes_columns_and_limits_before_shuffle(spark, odd_folder, plan):
    plan_text = plan(QUERIES["hot_items_backfill"](spark, odd_folder))
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan_text
    )
    assert re.search(r"PushedFilters: .*\(behavior,pv\)", plan_text)
    assert "row_number(), 5, Partial" in plan_text


def test_wide_windows_are_exploded_only_after_last_shuffle(spark, odd_folder, plan):
    plan_text = plan(
        LAST_DAY.counts(read_table(spark, odd_folder, "ad_clicks"), ["province"])
    )
    assert "Expand" not in plan_text
    assert plan_text.index("Generate") < plan_text.index("Exchange")


def test_click_numbering_partitions_hot_keys_by_slice(spark, odd_folder, plan):
    plan_text = plan(add_click_numbers(read_table(spark, odd_folder, "ad_clicks")))
    assert re.search(
        r"hashpartitioning\(user_id\S+ ad_id\S+ click_day\S+ _slice", plan_text
    )


def test_blacklist_applies_window_group_limit_before_shuffle(spark, odd_folder, plan):
    plan_text = plan(blacklist(read_table(spark, odd_folder, "ad_clicks")))
    assert "row_number(), 101, Partial" in plan_text


def test_slice_size_follows_advisory_partition_size(spark):
    session = spark.newSession()
    session.conf.unset(MIN_SLICE_ROWS_SETTING)
    df = session.range(5_000).selectExpr("1 AS key")
    assert KeySlices(df, ["key"]).most_slices == 1
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    assert KeySlices(df, ["key"]).most_slices > 8


def test_filter_pushdown_does_not_duplicate_parsing(spark, odd_folder, plan):
    parsed = parse_feed_lines(read_table(spark, odd_folder, "feed_lines"), "behavior")
    plan_text = plan(
        parsed.filter("feed = 'behavior' AND reason IS NULL AND behavior = 'pv'")
    )
    assert plan_text.count("split(") == 1
    assert "EqualTo(feed,behavior)" in plan_text


def test_temporary_results_deletes_only_files_created_in_its_scope(spark):
    files = [materialize(spark.range(1)).inputFiles()[0]]
    with temporary_results():
        files.append(materialize(spark.range(1)).inputFiles()[0])
    assert [FilePath(spark, file).exists() for file in files] == [True, False]


def test_iterative_algorithm_keeps_only_last_checkpoint(spark):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    existing_paths = set(scratch_dir.glob("*"))
    components = connected_components(
        spark.range(30).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
    assert components.count() == 30


def test_scratch_path_uses_checkpoint_dir_on_cluster():
    session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    assert new_scratch_path(session, "step").startswith(
        "hdfs://shared/checkpoints/tillstream-app/"
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "step")
