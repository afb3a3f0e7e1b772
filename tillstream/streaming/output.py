"""The output directory layout of an incremental job.

<output>/<table>/batch=<n>/     rows that batch n wrote to a table, as plain Parquet
<output>/_carried/<n>/          state that batch n saved for the next batch
<output>/_checkpoint/           checkpoint of the input read so far
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.sources.files import FilePath

# Tombstone flag: in a keyed table, a row with this column set deletes its key.
DELETED_COLUMN = "is_deleted"
LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class TableLayout:
    """Table metadata: the ``schema``, upsert ``keys`` and partition column (``period``)."""

    schema: StructType
    keys: Sequence[str] = ()
    period: str | None = None

    def save(self, table_dir: FilePath) -> None:
        """Write the layout file to ``table_dir``, unless it already exists."""
        metadata = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "period": self.period,
        }
        (table_dir / LAYOUT_FILE).write_text_once(json.dumps(metadata))

    @classmethod
    def load(cls, table_dir: FilePath) -> TableLayout:
        """Load the layout of the table in ``table_dir``."""
        if not (table_dir / LAYOUT_FILE).exists():
            raise FileNotFoundError(f"no job has written a table to {table_dir}")
        metadata = json.loads((table_dir / LAYOUT_FILE).read_text())
        return cls(
            StructType.fromJson(metadata["schema"]),
            metadata["keys"],
            metadata["period"],
        )


class Output:
    """Reads the tables that a job has written under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = FilePath(spark, path)

    def has(self, table: str) -> bool:
        """Check whether ``table`` exists, even if it is empty."""
        return (self.folder / table / LAYOUT_FILE).exists()

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of ``table``: all rows, or the latest per key if keyed."""
        keys = self.layout(table).keys if self.batch_count(table) > 1 else ()
        return get_latest_rows(self.versions(table), keys)

    def versions(self, table: str) -> DataFrame:
        """Read every row ever written to ``table``, with its batch ID in the ``batch`` column."""
        schema = StructType(
            [*self.layout(table).schema, StructField("batch", LongType())]
        )
        df = self.spark.read.schema(schema).parquet(str(self.folder / table))
        return df.select(*schema.names)

    def layout(self, table: str) -> TableLayout:
        """Return the layout that ``table`` was created with."""
        return TableLayout.load(self.folder / table)

    def batch_count(self, table: str) -> int:
        """Return the number of batches that have written to ``table``."""
        return (self.folder / table / "batch=*").match_count()

    def handed_on(self, batch_id: int) -> FilePath:
        """Return the directory where the given batch saves state for the next batch."""
        return self.folder / "_carried" / str(batch_id)


def get_latest_rows(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows from the latest batch that wrote each key, excluding deleted keys."""
    if keys:
        version_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("batch")))
        versions_df = versions_df.withColumn("_age", version_rank).filter(
            col("_age") == 1
        )
    if DELETED_COLUMN in versions_df.columns:
        versions_df = versions_df.filter(~col(DELETED_COLUMN))
    return versions_df.drop("batch", "_age", DELETED_COLUMN)
