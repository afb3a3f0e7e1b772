"""Test that each pipeline stage handles its injected case and leaves other documents unchanged."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.building import frame, collect_sorted_rows
from tests.concurrency import submit_test_cases
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text, words
from tillstream.llm.tables import read_corpus_table
from tillstream.plans.lineage import materialize, new_scratch_path
from tillstream.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "passages",
    "n_removed_words",
    "others",
    "row",
    "length",
    "offset",
)
GOOD_TEXTS = {
    doc_id: generate_text(doc_id, 20 if doc_id % 10 == 0 else 240)
    for doc_id in range(60)
}
# Synthetic spam.
SPAM_TEXTS = {doc_id: "$$$ ".join(words(doc_id, 200)) for doc_id in range(60, 100)}
INJECTED_TEXTS = {
    100: f"Read more\n{generate_text(100, 240)}",
    101: replace_words(GOOD_TEXTS[1], 77),
    102: f"{generate_text(102, 180)} {generate_text(2, 60)}",
    103: generate_text(3, 100),
}


def make_documents_df(spark, rows):
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = make_documents_df(spark, (GOOD_TEXTS | SPAM_TEXTS | INJECTED_TEXTS).items())
    labels = [(doc_id, int(doc_id in GOOD_TEXTS)) for doc_id in GOOD_TEXTS | SPAM_TEXTS]
    docs.write.parquet(table_path(path, "documents"))
    frame(spark, "doc_id bigint, quality int", labels).write.parquet(
        table_path(path, "labels")
    )
    return path


def test_stage_outputs_are_correct_and_run_retains_only_final_checkpoint(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    stage_outputs = []
    for _, stage in STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        assert (
            docs.dtypes == input_df.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(collect_sorted_rows(docs, "doc_id", "text")))
    long_texts = {doc_id: text for doc_id, text in GOOD_TEXTS.items() if doc_id % 10}
    assert stage_outputs[0] == GOOD_TEXTS | INJECTED_TEXTS
    assert stage_outputs[1] == long_texts | INJECTED_TEXTS | {
        100: generate_text(100, 240)
    }
    assert stage_outputs[2] == {
        doc_id: text for doc_id, text in stage_outputs[1].items() if doc_id != 101
    }
    assert stage_outputs[3] == long_texts | {
        100: generate_text(100, 240),
        102: generate_text(102, 180),
    }

    scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    existing_paths = set(scratch_dir.iterdir())
    packed_df = run(spark, folder)
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert collect_sorted_rows(packed_df, "doc_id", "piece") == [
        (doc_id, 0) for doc_id in stage_outputs[3]
    ]


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, folder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, generate_text(7)),
        (None, None),
        (8, generate_text(8, 100_000)),
    ]
    docs = make_documents_df(spark, rows * 2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )

    def run_stage(name: str):
        stage = dict(STAGES)[name]
        return (
            docs,
            stage(spark, docs, folder).toArrow(),
            stage(spark, docs.limit(0), folder),
        )

    yield from submit_test_cases(request, run_stage)


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_cases_duplicates_conflicting_columns_and_empty_input(
    on_odd_rows, name
):
    docs, result, empty_result_df = on_odd_rows[name].result()
    assert empty_result_df.isEmpty()
    if name == "packing":
        assert result["piece"].to_pylist().count(0) == docs.count()
        return
    expected_count = {
        "quality_rules": 4,
        "near_duplicates": len(EDGE_CASE_TEXTS) + 5,
    }.get(name, docs.count())
    assert result.column_names == docs.columns and result.num_rows == expected_count
    assert all(
        set(result[column].to_pylist()) == {"x"} for column in CONFLICTING_COLUMNS
    )
