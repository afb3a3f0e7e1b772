"""Pre-tokenization for byte-level BPE, using only a few bytes of context around each position.

Text is split into pieces, and merges never cross a piece boundary. A piece is a run of letters,
digits or other symbols with its leading space; a run of whitespace; an English contraction; or a
special token.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tillstream.llm.arrays import concat_ranges

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Maximum context needed to find a boundary, special tokens aside: a contraction and two characters.
CONTEXT_BYTES = 16


def flag_piece_starts(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return a mask of the bytes that start a piece. ``text_offsets`` are the text boundaries."""
    size = len(data)
    is_boundary = np.zeros(size + CONTEXT_BYTES, bool)
    in_special = np.zeros(size, bool)
    is_boundary[text_offsets] = is_boundary[size:] = True
    for start, end in _find_special_token_spans(data, is_boundary, special_tokens):
        is_boundary[[start, end]], in_special[start + 1 : end] = True, True

    classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:size] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before other text. A plain space prefixes that text.
    last_space_idx = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:size]
    )
    is_start[last_space_idx[data[last_space_idx] == ord(" ")] + 1] = False
    while (
        is_continuation := _is_utf8_continuation(data[last_space_idx])
        & (last_space_idx > 0)
    ).any():
        last_space_idx -= is_continuation
    is_start[last_space_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:size])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    return is_start[:size] & ~in_special


def _find_special_token_spans(
    data: np.ndarray, is_boundary: np.ndarray, special_tokens: Iterable[bytes]
) -> list[tuple[int, int]]:
    longest_first = sorted(special_tokens, key=len, reverse=True)
    if not longest_first:
        return []
    matches = re.finditer(b"|".join(map(re.escape, longest_first)), data.tobytes())
    spans = (match.span() for match in matches)
    return [
        (start, end) for start, end in spans if not is_boundary[start + 1 : end].any()
    ]


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. ``data`` may start or end mid-character."""
    classes = np.append(
        _classify_code_points(np.arange(128)), np.full(128, OTHER, np.uint8)
    ).take(data)
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    is_complete = lead_idx + widths <= len(data)
    positions = concat_ranges(lead_idx[is_complete], widths[is_complete])
    code_points = np.frombuffer(
        data[positions].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    classes[positions] = _classify_code_points(unique_code_points)[inverse].repeat(
        widths[is_complete]
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with ``tokenizers``, whose Unicode version may differ from Python's."""
    text = "".join(map(chr, code_points))
    classes = np.full(len(text), OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}"),
        (NUMBER, r"\P{N}"),
        (SPACE, r"\S"),
    ):
        class_chars = Replace(Regex(negated_pattern), "").normalize_str(text)
        classes[np.searchsorted(code_points, list(map(ord, class_chars)))] = char_class
    return classes
