"""Test the BPE transducer against ``tokenizers``, and its lookahead against brute force."""

from __future__ import annotations

import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillstream.llm.bpe import ByteBpe, decode_ids, encode_texts
from tillstream.llm.bpe_merges import MergeList
from tillstream.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER
from tillstream.llm.tokenizing import tokenizer_path

FRAGMENTS = "' s t re ll d S a the 1 ² . ! é 字 🙂 <|endoftext|> <|end oftext|>".split()
FRAGMENTS += [" ", " ", " ", "\n", "\t", "\u3000", "\u0085", "\x1c", "\u0301"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER))


def assert_encoding_matches_reference(
    bpe: ByteBpe, reference: Tokenizer, texts: list[str]
) -> None:
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert bpe.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_encoding_matches_reference(bpe, library, texts):
    assert_encoding_matches_reference(bpe, library, texts)


def test_pretokenization_matches_reference_across_unicode(bpe, library):
    code_points = [cp for cp in range(0, 0x33000, 7) if not 0xD800 <= cp < 0xE000]
    assert_encoding_matches_reference(
        bpe, library, ["".join(f"{chr(cp)}'s" for cp in code_points)]
    )


def test_min_block_size_and_pieces_longer_than_window_match_reference(bpe, library):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=length)) for length in (30_000, 0, 1, 200)
    ]
    texts += [
        "a" * 3_001,
        "=" * 5_000,
        " " * 2_000 + "x",
        generate_text(1, 500).replace(" ", ""),
    ]
    texts += ["".join(rng.choices("etaoinsh", k=4_000)), "字é" * 1_000, "ÃÂ" * 999]
    for encoder in (
        bpe,
        ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER), block_bytes=1),
    ):
        assert_encoding_matches_reference(encoder, library, texts)


@pytest.mark.parametrize("seed", range(30))
def test_tokens_before_lookahead_window_are_unaffected_by_later_input(seed):
    rng = random.Random(seed)
    lengths = [1, 1]
    rules = {}
    for _ in range(4):
        pair = rng.randrange(len(lengths)), rng.randrange(len(lengths))
        if rules.setdefault(pair, len(lengths)) == len(lengths):
            lengths.append(lengths[pair[0]] + lengths[pair[1]])
    merges = MergeList(
        [0, 1], [(*pair, merged) for pair, merged in rules.items()], lengths
    )
    texts = np.array(list(product([0, 1], repeat=13)))
    starts = 13 * np.arange(len(texts))
    full_tokens = merges.transduce(texts.ravel(), starts, starts + 13).reshape(
        texts.shape
    )
    for prefix_len in range(1, 13):
        prefix_tokens = merges.transduce(
            texts.ravel(), starts, starts + prefix_len
        ).reshape(texts.shape)
        ends = np.arange(13) + merges.lengths[prefix_tokens]
        is_final = (prefix_tokens >= 0) & (ends <= prefix_len - merges.lookahead)
        assert (prefix_tokens[is_final] == full_tokens[is_final]).all()


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_batch_and_incremental_decoding_match_reference(bpe, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(pa.array([ids], pa.list_(pa.int32()))) == [expected]
    *prefixes, full_text = accumulate(
        bpe.emit_text(np.array(ids, np.int64).reshape(-1, 1))
    )
    assert full_text == expected and all(map(expected.startswith, prefixes))


def test_round_trips_edge_case_duplicate_and_long_rows(spark, bpe, library):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(1, 250_000)]
    docs = frame(
        spark,
        "text string, ids string, again bigint",
        [(text, "x", 0) for text in texts],
    )
    rows = decode_ids(encode_texts(docs, bpe), bpe, text="again").collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "").ids and decoded == (text or "")


def test_null_arrays_and_unknown_ids_decode_to_empty_string(spark, bpe):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64, 10**6],)], "ids array<int>"
    )
    assert [row.text for row in decode_ids(ids_df, bpe).collect()] == ["", "a"]
    assert decode_ids(encode_texts(documents(spark, []), bpe), bpe).isEmpty()


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="only byte-level"):
        ByteBpe.from_file(tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="a later merge"):
        MergeList([0, 1], [(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])
