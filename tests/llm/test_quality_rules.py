"""Test line-level cleaning: individual rules, document filtering, and counts against brute force."""

from __future__ import annotations

import random
from collections import Counter

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tillstream.llm.quality_rules import LineQualityRules, assess_lines, clean_lines

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_RULE_COLUMNS = ("n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines")
# Synthetic lines, mapped to whether each fails the punctuation, navigation and boilerplate rules.
LINE_CASES = {
    "Posted in gardening": (1, 0, 0),
    "WIN!!! BIG!!! NOW!!!": (1, 0, 0),
    " ".join(f"keyword{i}" for i in range(101)): (1, 0, 0),
    "News. | Sport and games | Weather": (0, 1, 0),
    "You are here: Shop > Garden > Tools": (0, 1, 0),
    "Read more…": (0, 1, 0),
    "This site uses cookies to count its visitors.": (0, 0, 1),
    "Privacy policy": (1, 0, 1),
    "": (0, 0, 0),
    "Yes!": (0, 0, 0),
    "All rights reserved.": (0, 0, 0),
    "これは文です。": (0, 0, 0),
    "a sentence that is long enough may well lack its full stop": (0, 0, 0),
    f"{generate_text('essay', 50)} It discusses the privacy policy.": (0, 0, 0),
}


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abé#|  \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(generate_text(seed % 2_500, 100) for seed in range(3_000)),
    ]
    actual = collect_sorted_rows(
        assess_lines(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_flags_and_removes_lines_that_fail_rules(spark):
    before = generate_text(1, 300)
    after = generate_text(2, 300)
    assessed_df = assess_lines(
        documents(spark, [f"{before}\n{line}\n{after}" for line in LINE_CASES])
    )
    for row, (line, failures) in zip(sorted(assessed_df.collect()), LINE_CASES.items()):
        assert tuple(row[column] for column in LINE_RULE_COLUMNS) == failures, line
        assert row.kept and row.clean_text == (
            f"{before}\n{after}" if any(failures) else row.text
        )


def test_drops_document_only_when_removed_text_exceeds_threshold(spark):
    texts = [f"{'a' * 59}.\n{'b' * lost_chars}" for lost_chars in (40, 41)]
    assessed_df = assess_lines(documents(spark, texts), LineQualityRules(min_words=1))
    assert collect_sorted_rows(assessed_df, "lost_chars", "base_failed", "kept") == [
        (40, False, True),
        (41, False, False),
    ]


def test_cleaning_preserves_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, f"Home\n{generate_text(1)}", "x", "y")] * 2 + [(1, None, "x", "y")]
    docs_df = frame(
        spark, "doc_id bigint, text string, kept string, report string", rows
    )
    assert (
        collect_sorted_rows(clean_lines(docs_df))
        == [(None, generate_text(1), "x", "y")] * 2
    )
    assert collect_sorted_rows(assess_lines(docs_df), "kept", "report") == [
        (False, "y"),
        (True, "y"),
        (True, "y"),
    ]


def test_empty_input(spark):
    assert assess_lines(documents(spark, [])).isEmpty()
