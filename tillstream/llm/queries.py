"""Queries that run each operator on a full corpus table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from tillstream.llm import settings
from tillstream.llm.bpe import ByteBpe, decode_ids, encode_texts
from tillstream.llm.html_extraction import extract_main_text, fit_block_weights
from tillstream.llm.language import fit_language_model, identify_languages
from tillstream.llm.near_duplicates import near_duplicate_classes
from tillstream.llm.neighbors import nearest_neighbors
from tillstream.llm.packing import pack_pieces
from tillstream.llm.quality_classifier import fit_quality_model, score_quality
from tillstream.llm.quality_rules import assess_lines
from tillstream.llm.similar_sets import SimilarityConfig
from tillstream.llm.tables import is_held_out, read_corpus_table
from tillstream.llm.tokenizing import tokenize_into_pieces, tokenizer_path


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and label with a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels")
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~is_held_out())))
    predicted = (col("score") >= settings.GOOD_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, repetition and failing-line counts, and whether it passes."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return assess_lines(docs).drop("text", "clean_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, fit_block_weights(pages)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster at an 85% similarity threshold."""
    return near_duplicate_classes(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(85)
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    bpe = ByteBpe.from_file(tokenizer_path(settings.BYTE_TOKENIZER))
    encoded = encode_texts(read_corpus_table(spark, folder, "documents"), bpe)
    return decode_ids(encoded.select("doc_id", "ids"), bpe).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbors(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, folder, "documents"),
        tokenizer_path(settings.WORD_TOKENIZER),
        capacity=settings.SEQUENCE_TOKENS,
        end_id=settings.END_OF_DOCUMENT_ID,
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksums, settings.SEQUENCE_TOKENS)
