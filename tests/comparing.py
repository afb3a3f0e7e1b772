"""Helpers to compare Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_duckdb_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(query))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    left = _sort_table(actual)
    right = _sort_table(expected)
    assert left.schema == right.schema, f"got {left.schema}, expected {right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"got {left.num_rows} rows, expected {right.num_rows}"
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), rtol=1e-12
            )
        elif not left[name].equals(right[name]):
            row_pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"column {name} differs: got {actual_row}, expected {expected_row}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_keys = [
        (name, "ascending") for name, dtype in fields if not pa.types.is_floating(dtype)
    ]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)
