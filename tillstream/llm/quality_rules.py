"""Rule-based cleaning: remove non-prose lines, then drop documents that lose too much text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.llm.arrays import to_list_array, lengths_to_offsets
from tillstream.llm.batches import (
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from tillstream.llm.text import Lines, count_character_classes

# Sentence and clause terminators in Latin, Chinese, Japanese, Devanagari, Arabic and Ethiopic text.
SENTENCE_PUNCTUATION_PATTERN = r"[.!?:;…。！？：；।؟۔።]"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"
# Web page navigation labels, matched against the whole line.
MENU_LABELS = (
    "home|menu|search|log ?in|log ?out|sign (in|up|out)|register|about( us)?|contact( us)?",
    "next( page)?|previous( page)?|back to top|skip to (main )?content|read more|share( this)?",
    r"page \d+ of \d+",
)
# Phrases from consent banners, calls to action and placeholders. Licence notices are deliberately
# excluded because users of the corpus must still be able to find them.
BOILERPLATE_PHRASES = (
    "(uses?|use of|accept( all)?) cookies|cookie (policy|settings|preferences)",
    "verwende[nt] cookies|utilis(e|ons) des cookies|utiliza(mos)? cookies",
    "privacy policy|terms (of use|of service|and conditions)",
    "datenschutzerklärung|politique de confidentialité|política de privacidad",
    "(enable|requires) javascript|javascript (is|must be) (disabled|required|enabled)",
    "(subscribe to|sign up for) our newsletter|follow us on|click here|lorem ipsum",
)
REPEAT_WINDOW_WORDS = 3

REPORT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, n_punctuation_lines bigint, "
    "n_navigation_lines bigint, n_boilerplate_lines bigint, lost_chars bigint, clean_text string"
)


@dataclass(frozen=True)
class LineQualityRules:
    """Thresholds for the quality rules. Character percentages exclude whitespace."""

    #: Min and max words in an unpunctuated line. Shorter is a fragment; longer is a word list.
    unpunctuated_words: tuple[int, int] = (10, 100)
    #: A line fails if its ``#*$%&<>!?`` characters exceed both this percentage and the count below.
    max_noise_percent: int = 15
    few_noisy_marks: int = 3
    #: A line with two or more separators is a menu if its entries average at most this many words.
    menu_entry_words: int = 3
    #: Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_boilerplate_words: int = 40
    #: A document fails with too few words, or too high a percentage of words in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    #: A document also fails if the removed lines hold more than this percentage of its characters.
    max_lost_percent: int = 40


def assess_lines(
    docs: DataFrame, rules: LineQualityRules = LineQualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail flag for each document's ``text``.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe
      the original text, and ``base_failed`` is true if it is too short or too repetitive.
    - ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines`` count the lines
      that fail each rule category; a line may fail several. Blank lines never fail.
    - ``clean_text`` omits the failing lines, and ``lost_chars`` counts the ``word_chars`` removed.
    - ``kept`` is false if ``base_failed`` is true or too much text was removed.

    Null text is treated as empty and therefore fails. All rows are preserved, including duplicates,
    and existing columns with these names are overwritten. No shuffle is required.
    """
    assessed, report_col = _with_quality_report(docs, rules)
    field_names = assessed.schema[report_col].dataType.names
    return assessed.withColumns(
        {name: col(report_col)[name] for name in field_names}
    ).drop(report_col)


def clean_lines(
    docs: DataFrame, rules: LineQualityRules = LineQualityRules()
) -> DataFrame:
    """Return rows passing :func:`assess_lines`, with ``text`` cleaned and other columns intact."""
    assessed, report_col = _with_quality_report(docs, rules)
    valid_docs = assessed.filter(col(report_col)["kept"])
    return valid_docs.withColumn("text", col(report_col)["clean_text"]).drop(report_col)


def _with_quality_report(
    docs: DataFrame, rules: LineQualityRules
) -> tuple[DataFrame, str]:
    report_col = unique_column_name(docs, "report")
    assessed = with_computed_columns(
        docs,
        sanitize_text("text"),
        lambda texts: {report_col: _assess_texts(texts, rules)},
        f"{report_col} struct<{REPORT_SCHEMA}>",
    )
    return assessed, report_col


def _assess_texts(texts: pa.Array, rules: LineQualityRules) -> pa.StructArray:
    lines = Lines.of(texts)
    class_counts = count_character_classes(lines.texts)
    line_chars = sum(class_counts.values()) - class_counts["space"]
    failures = {
        "n_punctuation_lines": _fails_punctuation(
            lines, class_counts, line_chars, rules
        ),
        "n_navigation_lines": _fails_navigation(lines, rules),
        "n_boilerplate_lines": _fails_boilerplate(lines, rules),
    }
    is_removed = np.any(list(failures.values()), axis=0)
    word_chars = lines.per_text(line_chars)
    lost_chars = lines.per_text(line_chars * is_removed)

    words = lines.words.regrouped(lines.offsets)
    repeat_words = words.count_in_repeats(REPEAT_WINDOW_WORDS)
    is_repetitive = 100 * repeat_words > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | is_repetitive
    valid_lines = to_list_array(
        lines.texts.filter(~is_removed), lengths_to_offsets(lines.per_text(~is_removed))
    )
    report = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": lines.per_text(class_counts["symbol"] + class_counts["bar"]),
        "n_dup_lines": lines.per_text(lines.are_repeats()),
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * word_chars),
        **{name: lines.per_text(failed) for name, failed in failures.items()},
        "lost_chars": lost_chars,
        "clean_text": pc.binary_join(valid_lines, pa.scalar("\n", texts.type)),
    }
    return pa.record_batch(report).to_struct_array()


def _fails_punctuation(
    lines: Lines,
    class_counts: Mapping[str, np.ndarray],
    line_chars: np.ndarray,
    rules: LineQualityRules,
) -> np.ndarray:
    word_counts, (min_words, max_words) = lines.words.counts, rules.unpunctuated_words
    needs_punctuation = (word_counts > 0) & (
        (word_counts < min_words) | (word_counts > max_words)
    )
    noise_chars = class_counts["symbol"] + class_counts["emphasis"]
    is_noisy = (noise_chars > rules.few_noisy_marks) & (
        100 * noise_chars > rules.max_noise_percent * line_chars
    )
    return is_noisy | (
        needs_punctuation & ~_matches_pattern(lines, SENTENCE_PUNCTUATION_PATTERN)
    )


def _fails_navigation(lines: Lines, rules: LineQualityRules) -> np.ndarray:
    separator_counts = pc.count_substring_regex(
        lines.texts, MENU_SEPARATOR_PATTERN
    ).to_numpy()
    has_short_entries = (
        lines.words.counts - separator_counts
        <= rules.menu_entry_words * (separator_counts + 1)
    )
    is_label = _matches_pattern(
        lines, rf"(?i)^[^\pL\pN]*({'|'.join(MENU_LABELS)})[^\pL\pN]*$"
    )
    return ((separator_counts >= 2) & has_short_entries) | is_label


def _fails_boilerplate(lines: Lines, rules: LineQualityRules) -> np.ndarray:
    has_phrase = _matches_pattern(lines, f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    return has_phrase & (lines.words.counts <= rules.max_boilerplate_words)


def _matches_pattern(lines: Lines, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines.texts, pattern).to_numpy(zero_copy_only=False)
