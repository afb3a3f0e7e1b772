"""Extract the main text of web pages, removing boilerplate with a minimum cut.

A classifier scores each text block with its log-odds of being content, which set the capacities of
its source and sink edges. Smoothing edges connect blocks that are consecutive or close in the DOM
tree, so the minimum cut keeps a short line inside an article and drops a long one inside a menu.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.batches import (
    Columns,
    map_chunks,
    sanitize_text,
    with_computed_columns,
)
from tillstream.llm.boosting import sigmoid
from tillstream.llm.html_blocks import Block, Element, Role, parse_blocks
from tillstream.llm.min_cut import find_min_cut_source_side
from tillstream.llm.sampling import bounded_sample

# Classifier weights before any training, in log-odds per unit of each feature.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.6,
    "link_share": -7.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.7,
    "is_headline": 3.0,
    "is_notice": -2.0,
    "in_densest_element": 3.0,
}
# Total sample weight: the whole training set counts as this many independent examples.
EXAMPLE_WEIGHT = 20
NEWTON_STEPS = 12
# The log-odds from a block's own features are clipped to this range.
LOG_ODDS_RANGE = (-5.0, 4.0)
# Log-odds penalty for separating consecutive blocks of one element. It decays with tree distance.
SMOOTHNESS = 4.0
CAPACITY_PER_LOG_ODDS = 100
CONTENT_ROLES = (Role.MAIN, Role.ARTICLE)

_NOTICE_RE = re.compile(
    "©|all rights reserved|cookies|privacy policy|advertisement", re.IGNORECASE
)
_MAX_NOTICE_LENGTH = 300


class Region(IntEnum):
    """A block's page region, inferred from markup. The value is added to the block's log-odds."""

    FURNITURE = -12
    OUTSIDE = -6
    BESIDE = -2
    UNKNOWN = 0
    MAIN = 1
    ARTICLE = 4


def fit_block_weights(
    pages: DataFrame, *, max_pages: int = 2_000, max_blocks: int = 20_000
) -> np.ndarray:
    """Fit the classifier to a crawl, using at most ``max_pages`` pages and ``max_blocks`` blocks.

    No labels are needed: blocks that the markup clearly identifies as article or boilerplate serve
    as training examples. If either class is missing, the prior weights are returned.
    """
    sample_df = bounded_sample(
        pages.select(sanitize_text("html").alias("html")), "html", max_pages
    )
    blocks_df = map_chunks(
        sample_df,
        _build_training_examples,
        "features array<double>, is_content boolean",
    )
    examples = sorted(
        bounded_sample(blocks_df, "features", max_blocks // 2, ["is_content"]).collect()
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if len({example.is_content for example in examples}) < 2:
        return prior
    features, labels = map(np.array, zip(*examples))
    sample_weights = (
        EXAMPLE_WEIGHT / 2 / np.where(labels, labels.sum(), (~labels).sum())
    )
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (labels - probs)) - (weights - prior)
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.eye(len(prior))
        weights = weights + np.linalg.solve(hessian, gradient)
    return weights


def _build_training_examples(pages: pa.RecordBatch) -> Columns:
    examples = [
        (features, region is Region.ARTICLE)
        for page in pages["html"].to_pylist()
        for features, region in _extract_block_features(*parse_blocks(page))
        if region in (Region.ARTICLE, Region.FURNITURE)
    ]
    return {
        "features": [row for row, _ in examples],
        "is_content": [label for _, label in examples],
    }


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Add or replace ``text`` with the content blocks of the full ``html``, joined by spaces.

    ``weights`` come from :func:`fit_block_weights` and default to ``PRIOR_WEIGHTS``. A null or
    empty page, or one without content, produces an empty string. All rows are preserved, including
    duplicates. No shuffle is needed.
    """
    weight_vector = np.array(
        list(PRIOR_WEIGHTS.values()) if weights is None else weights
    )
    return with_computed_columns(
        pages,
        sanitize_text("html"),
        lambda chunk: {
            "text": [
                _extract_page_text(page, weight_vector) for page in chunk.to_pylist()
            ]
        },
        "text string",
    )


def _extract_page_text(page: str, weights: np.ndarray) -> str:
    blocks, elements = parse_blocks(page)
    if not blocks:
        return ""
    features, regions = zip(*_extract_block_features(blocks, elements))
    log_odds = (np.array(features) @ weights).clip(*LOG_ODDS_RANGE) + regions
    terminal_capacities = (CAPACITY_PER_LOG_ODDS * log_odds).astype(int).tolist()
    is_content = find_min_cut_source_side(
        terminal_capacities, _iter_smoothing_edges(blocks)
    )
    return " ".join(block.text for block in compress(blocks, is_content))


def _extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[tuple[list[float], Region]]:
    """Yield each block's feature vector, in ``PRIOR_WEIGHTS`` order, and its region."""
    regions = _assign_regions(blocks, elements)
    best_region = max(
        (regions[block.element] for block in blocks), default=Region.UNKNOWN
    )
    candidates = [block for block in blocks if regions[block.element] is best_region]
    densest_subtree = _collect_subtree(_find_densest_element(candidates), elements)
    for text, link_density, element in blocks:
        features = (
            1,
            math.log(text.count(" ") + 1),
            link_density,
            text[-1] in ".!?…。",
            element.tag in ("p", "blockquote", "pre"),
            element.tag == "h1",
            len(text) <= _MAX_NOTICE_LENGTH and bool(_NOTICE_RE.search(text)),
            element in densest_subtree,
        )
        yield list(map(float, features)), regions[element]


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_densest_element(blocks: list[Block]) -> Element | None:
    """Return the element with the most non-link text directly under it.

    A headline and the text that follows it in the same container count double.
    """
    density, headline_containers = Counter(), set()
    for block in blocks:
        is_container = block.element.tag in ("", "div", "td", "article", "main", "body")
        container = block.element if is_container else block.element.parent
        if block.element.tag == "h1":
            headline_containers.add(container)
        density[container] += _non_link_length(block) * (
            2 if container in headline_containers else 1
        )
        density[container.parent or container] += _non_link_length(block) / 2
    return max(density, key=density.get, default=None)


def _collect_subtree(root: Element | None, elements: list[Element]) -> set[Element]:
    subtree = set()
    for element in elements:
        if element is root or element.parent in subtree:
            subtree.add(element)
    return subtree


def _sum_by_subtree(
    values: Iterable[tuple[Element, float]], elements: list[Element]
) -> Counter:
    """Sum the values over each element's subtree. The page total is stored under ``None``."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _sum_text_and_headlines(
    blocks: list[Block], elements: list[Element]
) -> tuple[Counter, Counter]:
    text_lengths = [(block.element, _non_link_length(block)) for block in blocks]
    headline_lengths = (entry for entry in text_lengths if entry[0].tag == "h1")
    return _sum_by_subtree(text_lengths, elements), _sum_by_subtree(
        headline_lengths, elements
    )


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the elements in menus, footers, ads, comments and similar boilerplate."""
    text_lengths, headline_lengths = _sum_text_and_headlines(blocks, elements)
    landmark_counts = _sum_by_subtree(
        ((el, 1) for el in elements if el.role in CONTENT_ROLES), elements
    )
    boilerplate, content_elements = set(), set()
    for element in elements:
        if element.role in CONTENT_ROLES or element.parent in content_elements:
            content_elements.add(element)
        has_content_headline = element in content_elements and headline_lengths[element]
        is_flagged = element.role is Role.FURNITURE or (
            element.role is Role.HEADER and not has_content_headline
        )
        # Page wrappers, such as an outer form or a "with-sidebar" container, are not boilerplate.
        has_content = (
            headline_lengths[element]
            or landmark_counts[element] == landmark_counts[None] > 0
        )
        is_page_wrapper = has_content and 2 * text_lengths[element] > text_lengths[None]
        if element.parent in boilerplate or (is_flagged and not is_page_wrapper):
            boilerplate.add(element)
    return boilerplate


def _assign_regions(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, Region]:
    boilerplate = _find_boilerplate_elements(blocks, elements)
    remaining_blocks = [block for block in blocks if block.element not in boilerplate]
    text_lengths, headline_lengths = _sum_text_and_headlines(remaining_blocks, elements)
    # Teasers are also marked up as articles, but they are short and have no headline.
    candidates = [
        element
        for element in elements
        if element.role in CONTENT_ROLES
        and (
            headline_lengths[element] or 4 * text_lengths[element] > text_lengths[None]
        )
    ]
    main_element = max(
        candidates,
        key=lambda el: (el.role is Role.ARTICLE, text_lengths[el]),
        default=None,
    )
    regions = {None: Region.UNKNOWN if main_element is None else Region.OUTSIDE}
    for element in elements:
        regions[element] = regions[element.parent]
        if element in boilerplate:
            regions[element] = Region.FURNITURE
        elif element is main_element:
            regions[element] = (
                Region.ARTICLE if main_element.role is Role.ARTICLE else Region.MAIN
            )
        elif element.role in CONTENT_ROLES:
            regions[element] = max(regions[element], Region.BESIDE)
    return regions


def _iter_smoothing_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the next block and to the next sibling with the same tag."""
    max_capacity = SMOOTHNESS * CAPACITY_PER_LOG_ODDS
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        yield i, i + 1, int(
            max_capacity / (1 + _tree_distance(block.element, next_block.element))
        )
    last_index_by_key: dict[tuple, int] = {}
    for i, block in enumerate(blocks):
        sibling_key = (block.element.parent, block.element.tag)
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], i, int(max_capacity / 3)
        last_index_by_key[sibling_key] = i


def _tree_distance(left: Element, right: Element) -> int:
    """Return the number of edges on the path between two elements of a tree."""
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
