"""Test that every catalog query handles empty input and has scalable physical plans."""

from __future__ import annotations

import re
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from tests.concurrency import submit_test_cases
from tests.odd_tables import write_rows
from tillstream import catalog
from tillstream.sources.tables import SCHEMAS

QUERIES = catalog.queries()
CAPTURED_PLANS: ContextVar[list[str]] = ContextVar("plans")


def record_plan(df: DataFrame) -> None:
    if (plans := CAPTURED_PLANS.get(None)) is not None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_folder):
    """Run each query, capturing its rows and the plans of its result and intermediate writes."""
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(name: str):
        CAPTURED_PLANS.set([])
        record_plan(result := QUERIES[name](spark, odd_folder))
        return result.toArrow(), CAPTURED_PLANS.get()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield from submit_test_cases(request, run_query)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_tables")
    for table in SCHEMAS:
        write_rows(data_dir, table, [])
    yield from submit_test_cases(
        request, lambda name: QUERIES[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    odd_results, name
):
    for plan in odd_results[name].result()[1]:
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop|Exchange SinglePartition", plan
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(empty_results, name):
    assert empty_results[name].result() == []
