"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py CORPUS OUTPUT

Each stage takes the previous stage's output and the corpus directory, and its result is
materialized as Parquet in the checkpoint directory. All stages but the last preserve their input
columns, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tillstream.llm import settings
from tillstream.llm.batches import unique_column_name
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.packing import pack_pieces
from tillstream.llm.passages import remove_repeated_passages
from tillstream.llm.quality_classifier import fit_quality_model, score_quality
from tillstream.llm.quality_rules import clean_lines
from tillstream.llm.tables import is_held_out, read_corpus_table
from tillstream.llm.tokenizing import tokenize_into_pieces, tokenizer_path
from tillstream.plans.lineage import release, stores_result
from tillstream.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a classifier trained on the corpus ``labels`` table.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no labels, all rows are kept.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    score_col = unique_column_name(docs, "score")
    scored_df = score_quality(docs, fit_quality_model(docs, labels_df), name=score_col)
    return scored_df.filter(col(score_col) >= settings.GOOD_QUALITY_SCORE).drop(
        score_col
    )


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, noise and boilerplate lines, and drop documents that lose too much text.

    Null, short and repetitive texts are also dropped. Duplicate rows are kept or dropped together.
    """
    return _recompute_n_chars(clean_lines(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Duplicate rows are reduced to one. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and drop documents left empty.

    Rows with no words or a null id pass through unchanged. Duplicate rows are treated identically.
    """
    # Nest the input columns in a struct to avoid name collisions with those the operator adds.
    passthrough = struct("*").withField("text", lit("")).alias("others")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    filtered_df = deduped_df.filter((col("n_removed_words") == 0) | (col("text") != ""))
    nested_df = filtered_df.select(
        col("others").withField("text", col("text")).alias("row")
    )
    return _recompute_n_chars(nested_df.select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces of at most 4096 ``ids`` and pack them into training sequences.

    Every row is packed, including duplicates. Null or empty text yields only the end-of-document id.
    """
    path = tokenizer_path(settings.WORD_TOKENIZER)
    capacity = settings.SEQUENCE_TOKENS
    pieces_df = tokenize_into_pieces(
        docs, path, capacity=capacity, end_id=settings.END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces_df, capacity)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", apply_line_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table, retaining only the final checkpoint."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
        release(*checkpoints)
        checkpoints = [docs]
    return docs


@stores_result
def _apply_stage(docs: DataFrame, stage: Stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
