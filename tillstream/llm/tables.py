"""Corpus tables, each stored as ``<name>.parquet`` in the corpus folder.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` (0 or 1), for a subset of the documents
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding`` (floats or doubles)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillstream.sources.tables import table_path

FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a corpus folder, including any extra columns."""
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% holdout split excluded from training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
