"""Check queries on the sample corpus against reference SQL, held-out labels or brute force."""

from __future__ import annotations

import html
import math
import re
import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_tables_equal, run_duckdb_sql
from tillstream.llm import queries, settings
from tillstream.llm.__main__ import main
from tillstream.llm.tokenizing import TOKEN_ID_DTYPE, tokenizer_path
from tillstream.plain_sql import load_plain_sql
from tillstream.sources.tables import table_path


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def joined(spark, folder):
    def run_and_join(query, table: str) -> pd.DataFrame:
        result_pdf = query(spark, folder).toArrow().to_pandas()
        return result_pdf.merge(pd.read_parquet(table_path(folder, table)))

    return run_and_join


@pytest.mark.parametrize(
    "query", [queries.line_rule_verdicts, queries.near_duplicate_documents]
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_tables_equal(
        query(spark, folder).toArrow(),
        run_duckdb_sql(folder, load_plain_sql(query.__name__)),
    )


def test_cli_writes_query_result(spark, folder, tmp_path):
    main(["line_rule_verdicts", folder, str(tmp_path / "out")], spark)
    documents_pdf = pd.read_parquet(table_path(folder, "documents"))
    assert sorted(pd.read_parquet(tmp_path / "out").doc_id) == sorted(
        documents_pdf.doc_id
    )


def test_language_accuracy_on_held_out_documents(joined):
    result_pdf = joined(queries.document_languages, "documents")
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() >= 0.98


def test_quality_accuracy_on_held_out_documents(joined):
    result_pdf = joined(queries.quality_scores, "labels")
    assert (result_pdf.quality == result_pdf.predicted)[
        result_pdf.held_out
    ].mean() >= 0.97


def test_page_texts_match_article_content(joined):
    for row in joined(queries.page_texts, "pages").itertuples():
        article = re.sub(
            "</?b>", "", re.search("(?s)<article>.*</article>", row.html)[0]
        )
        assert row.text == " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)


def test_token_digests(joined):
    tokenizer = Tokenizer.from_file(tokenizer_path(settings.BYTE_TOKENIZER))
    for row in joined(queries.token_digests, "documents").itertuples():
        ids = tokenizer.encode(row.text).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()


def test_neighbor_recall(spark, folder):
    embeddings_pdf = pd.read_parquet(table_path(folder, "embeddings"))
    ids = embeddings_pdf.vec_id.to_numpy()
    matrix = np.stack(embeddings_pdf.embedding).astype(float)
    ground_truth = {
        (query_id, neighbor_id)
        for query_id, query_vector in zip(ids[ids % 20 == 0], matrix[ids % 20 == 0])
        for neighbor_id in [
            vec_id
            for vec_id in ids[np.argsort(-matrix @ query_vector)]
            if vec_id != query_id
        ][:20]
    }
    retrieved = (
        queries.embedding_neighbors(spark, folder)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(retrieved) == len(ground_truth)
    assert len(ground_truth.intersection(map(tuple, retrieved))) >= 0.9 * len(
        ground_truth
    )


def test_packed_sequence_count_is_within_one_percent_of_lower_bound(joined):
    tokenizer = Tokenizer.from_file(tokenizer_path(settings.WORD_TOKENIZER))
    result_pdf = joined(queries.packed_pieces, "documents")
    assert result_pdf.sequence_id.nunique() <= 1.01 * math.ceil(
        result_pdf.length.sum() / 4096
    )
    for row in result_pdf.itertuples():
        ids = [*tokenizer.encode(row.text).ids, 1][row.start : row.start + 4096]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, TOKEN_ID_DTYPE))
