"""Check packing against a reference best-fit, and tokenization against the ``tokenizers`` library."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillstream.llm import tokenizing
from tillstream.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from tillstream.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER
from tillstream.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    WordEncoder,
    tokenize_into_pieces,
    tokenizer_path,
)


def reference_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_reference_best_fit(histogram):
    loads, placed_counts = Counter(), Counter()
    for slots in plan_best_fit(histogram, 24):
        assert slots.first_rank == placed_counts[slots.length]
        placed_counts[slots.length] += slots.sequences * slots.per_sequence
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert slots.first_offset == loads[sequence_id]
            loads[sequence_id] += slots.per_sequence * slots.length
    assert placed_counts == histogram
    assert sorted(loads.values()) == reference_best_fit_loads(
        list(Counter(histogram).elements()), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert sum(1 for _ in plan_best_fit(histogram, 4096)) < 50_000


def test_packing_is_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(6)
    rows = [(n, 7 if n % 3 == 0 else rng.randint(1, 64)) for n in range(900)] + [
        (None, 9)
    ] * 40
    conflicting_columns = dict.fromkeys(
        ["offset", "rank", "row", "draw", "part"], lit("x")
    )
    pieces_df = frame(spark, "doc_id bigint, length bigint", [*rows, (1, None), (2, 0)])
    packed_dfs = [
        pack_pieces(pieces_df.withColumns(conflicting_columns).repartition(n), 64)
        for n in (1, 5)
    ]
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])
    assert Counter(collect_sorted_rows(packed_dfs[0], "doc_id", "length")) == Counter(
        rows
    )
    loads = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_dfs[0], "sequence_id", "offset", "length"
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_best_fit_loads(
        [length for _, length in rows], 64
    )


def test_pieces_match_reference_tokenizer_and_assemble_into_sequences(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    edge_case_text = (
        "It's ΟΔΟΣ İ e\u0301 \u0301a<|endoftext|>b <|ENDOFTEXT|> 12.5\u3000x\x1cy !'s"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        edge_case_text,
        "a " * 499,
        "a " * 500,
        generate_text(1, 60_000),
    ]
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        chunks = enumerate(np.split(ids, range(500, len(ids), 500)))
        expected += [
            (doc_id, n, 500 * n, len(chunk), chunk.tobytes()) for n, chunk in chunks
        ]
    docs_df = documents(spark, texts).withColumn("length", lit(-1))
    pieces_df = tokenize_into_pieces(docs_df, path, capacity=500, end_id=1)
    assert collect_sorted_rows(pieces_df) == expected

    packed_df = pack_pieces(pieces_df, 500)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][TOKEN_ID_DTYPE.itemsize * offset :].startswith(
            ids
        )


def test_word_encoder_matches_reference_tokenizer_across_unicode():
    path = tokenizer_path(WORD_TOKENIZER)
    code_points = [
        code_point
        for code_point in range(0, 0x33000, 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = (
        " ".join(f"E{chr(code_point)}'s" for code_point in code_points)
        + " "
        + "ab" * 3_000
    )
    ids, _ = WordEncoder(path).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text).ids


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    encoder = WordEncoder(tokenizer_path(WORD_TOKENIZER))
    texts = pa.array([generate_text(1)])
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    assert encoder.encode(texts)[0].tolist() == encoder.encode(texts)[0].tolist()


def test_empty_input(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    pieces_df = tokenize_into_pieces(documents(spark, []), path, capacity=8, end_id=1)
    assert pack_pieces(pieces_df, 8).isEmpty()


def test_rejects_oversized_pieces_and_whitespace_preserving_tokenizers(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(frame(spark, "length bigint", [(9,)]), 8)
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(tokenizer_path(BYTE_TOKENIZER))
