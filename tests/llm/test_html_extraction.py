"""Test the minimum cut against brute force, and main text extraction on synthetic pages."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import generate_text
from tillstream.llm.html_blocks import parse_blocks
from tillstream.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
)
from tillstream.llm.min_cut import find_min_cut_source_side

ONE = generate_text(1, 60)
TWO = generate_text(2, 48)
CHATTER = generate_text(3, 72)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title {ONE} {TWO}"
PAGES = {
    "landmarks": (
        f"<head><title>Tab</title></head><header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header>"
        f"<main><article>{BODY}</article><aside><p>{CHATTER}</aside></main><footer>© Site</footer>",
        TEXT,
    ),
    "class names": (
        f'<div class="topMenu">{NAV_LINKS_HTML}</div><div class="layout with-sidebar"><div id=content>{BODY}'
        f"</div><div class='side-bar widget'>{CHATTER}</div></div><div class=cookie-bar>OK</div>",
        TEXT,
    ),
    "no hints": (
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{BODY}</div><div>© Site. All rights reserved.</div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{BODY}<tr><td>© Site</table>",
        TEXT,
    ),
    "longer comments": (
        f'<article>{BODY}</article><section id="comments">'
        + f'<article><div class="content"><p>{CHATTER}</p></div></article>' * 5,
        TEXT,
    ),
    "unmarked comments": (
        f"<div><div>{BODY}</div><div>"
        + f"<div><p>{generate_text(4, 24)}</p></div>" * 12,
        TEXT,
    ),
    "no headline": (
        f'<div class="has-sidebar"><main><p>{ONE}</main><aside>{TWO}</aside>',
        ONE,
    ),
    "furniture inside": (
        f'<article><header><h1>Title</h1></header><p>{ONE}<div class="ad">{CHATTER}</div><p>{TWO}'
        f"<ul>{NAV_LINKS_HTML}</ul><form><label>Mail</label><input><button>Send</button></form></article>",
        TEXT,
    ),
    "teasers": (
        f"<article>{BODY}</article>" + "<article><p>Also read this.</article>" * 3,
        TEXT,
    ),
    "form around all": (
        f"<form><nav>{NAV_LINKS_HTML}</nav><div>{BODY}</div></form>",
        TEXT,
    ),
    "unclosed menu": (f"<nav><ul>{NAV_LINKS_HTML}</ul><article>{BODY}</article>", TEXT),
    "terse lines": (
        f"<div><p>{ONE}</p><p>No</p><p><a href=x>Source</a></p><p>{TWO}</p></div>",
        f"{ONE} No Source {TWO}",
    ),
    "inline markup": (
        "<article><P>a<b>b</b> \n c<br>d <a title='x>y'>e</a>&amp;&lt;p&gt;&#233;&#x41; 1 < 2</P>",
        "ab c d e&<p>éA 1 < 2",
    ),
    "unread parts": (
        '<article><p>a<script>x="</p>"</script><!-- <p>no --><style>p{}</style>b<svg><text>no'
        '</text></svg><p hidden>no<p style="display: none">no</p>'
        '<p>c<span hidden>no</span>d<a href="cut',
        "ab cd",
    ),
    "endless number": (f"<article>&#{'9' * 5_000};</article>", "\ufffd"),
    "very long": ("<article>" + "<p>Line." * 30_000, " ".join(["Line."] * 30_000)),
    "very deep": ("<article>" + "<div><b>" * 20_000 + ONE + "</i>" * 20_000, ONE),
    "plain text": (ONE, ONE),
    "only furniture": (f"<nav>{NAV_LINKS_HTML}</nav><footer>{CHATTER}</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}
NODE_STRATEGY = st.integers(0, 6)


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(NODE_STRATEGY, NODE_STRATEGY, st.integers(0, 6)), max_size=14),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(odds) for odds, label in zip(terminals, labels) if label != (odds > 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    assert cost(find_min_cut_source_side(terminals, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <b> </b> <li> <td> <div> </div> <hr> <a> x y".split())
    )
)
def test_parsing_malformed_html_preserves_text(parts):
    blocks, _ = parse_blocks("".join(parts))
    assert "".join(block.text for block in blocks) == "".join(
        p for p in parts if "<" not in p
    )


@pytest.fixture(scope="module", params=["prior", "fitted"])
def extracted(request, spark):
    rows = [(name, html, 0) for name, (html, _) in PAGES.items()]
    pages_df = frame(spark, "name string, html string, text bigint", rows + rows[:1])
    weights = fit_block_weights(pages_df) if request.param == "fitted" else None
    texts = collect_sorted_rows(extract_main_text(pages_df, weights), "name", "text")
    assert len(texts) == len(rows) + 1
    return dict(texts)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_empty_input(spark):
    pages_df = frame(spark, "html string", [])
    assert fit_block_weights(pages_df).tolist() == list(PRIOR_WEIGHTS.values())
    assert extract_main_text(pages_df).isEmpty()
