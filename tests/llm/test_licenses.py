"""Test license scanning: notices, inheritance, and similarity against a reference TF-IDF."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.building import frame, collect_sorted_rows
from tests.llm.corpus import generate_text
from tillstream.llm.license_templates import PROPRIETARY, TEMPLATES
from tillstream.llm.licenses import UNRECOGNIZED, scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string"


def make_source_with_license_header(license_id: str) -> str:
    return (
        textwrap.indent(textwrap.fill(TEMPLATES[license_id][-1], 60), "# ")
        + "\nprint(1)\n"
    )


# The copyright holders and years are fictional test data.
ALL_RIGHTS_RESERVED_NOTICE = "Copyright (c) 2021 Acme Corp. All rights reserved."
COPYRIGHT_NOTICE = "© 2019-2024 Kim Roe, Lee Poe and Acme GmbH."
# Synthetic file tree: path -> (text, expected license, path the license is inherited from).
FILE_TREE = {
    "shop/LICENSE": (textwrap.fill(TEMPLATES["MIT"][-1]), "MIT", None),
    "shop/app.py": ("print(1)", "MIT", "shop/LICENSE"),
    "/shop//deep/er/notes.txt": (None, "MIT", "shop/LICENSE"),
    "shop/license_check.py": ("", "MIT", "shop/LICENSE"),
    "shop/two.py": (
        make_source_with_license_header("BSD-2-Clause"),
        "BSD-2-Clause",
        None,
    ),
    "shop/three.py": (
        make_source_with_license_header("BSD-3-Clause"),
        "BSD-3-Clause",
        None,
    ),
    "shop/lesser.py": (make_source_with_license_header("LGPL-2.1"), "LGPL-2.1", None),
    "shop/closed.c": (f"/* {ALL_RIGHTS_RESERVED_NOTICE} */\nint a;", PROPRIETARY, None),
    "shop/page.txt": (
        f"Text.\n{COPYRIGHT_NOTICE} All Rights Reserved.",
        PROPRIETARY,
        None,
    ),
    "shop/signed.txt": (
        f"{COPYRIGHT_NOTICE} Licensed under the ISC License.",
        "ISC",
        None,
    ),
    "shop/granted.py": (
        f"# {ALL_RIGHTS_RESERVED_NOTICE}\n# Licensed under the ISC License.",
        "ISC",
        None,
    ),
    "shop/credit.txt": (COPYRIGHT_NOTICE, "MIT", "shop/LICENSE"),
    "tag.py": ("# SPDX-License-Identifier: MIT\nprint(1)", "MIT", None),
    "shop/tag.c": (
        f"/* {ALL_RIGHTS_RESERVED_NOTICE}\n * SPDX-License-Identifier: GPL-2.0-only */",
        "GPL-2.0",
        None,
    ),
    "shop/tag.java": (
        f"// {COPYRIGHT_NOTICE} SPDX-License-Identifier: EPL-2.0",
        "EPL-2.0",
        None,
    ),
    "shop/tag.rs": (
        "// SPDX-License-Identifier: ISC OR Apache-2.0",
        "ISC OR Apache-2.0",
        None,
    ),
    "shop/tags.md": (
        "Write SPDX-License-Identifier: and a name.",
        "MIT",
        "shop/LICENSE",
    ),
    "shop/vendor/COPYING": (
        "GNU GENERAL PUBLIC LICENSE\nVersion 2\n\nPreamble",
        "GPL-2.0",
        None,
    ),
    "shop/vendor/LICENSE.md": ("See the other file.", UNRECOGNIZED, None),
    "shop/vendor/lib/a.c": ("int a;", "GPL-2.0", "shop/vendor/COPYING"),
    "shop/secret/LICENCE.OWN": ("Ask us first.", UNRECOGNIZED, None),
    "shop/secret/b.c": ("int b;", UNRECOGNIZED, "shop/secret/LICENCE.OWN"),
    "shopping/list.txt": ("Mit.\nMit der Milch.", None, None),
    "long.txt": (
        f"{generate_text(1, 200_000)}\nLicensed under CC BY-SA 4.0.",
        "CC-BY-SA-4.0",
        None,
    ),
    None: ("Released under the MIT License.", "MIT", None),
    "": ("text", None, None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(None, path, text) for path, (text, _, _) in FILE_TREE.items()]
    conflicting_cols = dict.fromkeys(["license", "file", "folder", "term"], lit(0))
    results = scan_licenses(
        frame(spark, FILES_SCHEMA, rows * 2).withColumns(conflicting_cols)
    ).collect()
    assert len(results) == len(FILE_TREE)
    return {row.path: row for row in results}


@pytest.mark.parametrize("path", FILE_TREE)
def test_file_uses_own_license_or_inherits_from_nearest_ancestor(scanned, path):
    (_, expected, inherited_from), row = FILE_TREE[path], scanned[path]
    origin = "inherited" if inherited_from else "own" if expected else "none"
    assert (row.license, row.origin) == (expected, origin)
    assert row.license_path == (path if origin == "own" else inherited_from)


def test_duplicate_rows_do_not_affect_similarity(scanned):
    assert (
        scanned["shop/LICENSE"].similarity == scanned["shop/three.py"].similarity == 1
    )


def test_similarity_matches_reference_and_breaks_ties_by_name(spark):
    rng, terms = random.Random(2), "abcdefghijkl"
    templates = {name: " ".join(rng.choices(terms, k=12)) for name in "DCB"}
    templates["A"] = templates["D"]
    doc_freq = Counter(
        term for text in templates.values() for term in set(text.split())
    )

    def compute_tfidf(text: str) -> dict[str, float]:
        counts = Counter(re.findall(r"\w", text)).items()
        return {
            t: (1 + math.log(n)) * (1 + math.log(5 / (1 + doc_freq[t])))
            for t, n in counts
        }

    def find_best_match(text: str) -> tuple:
        query, matches = compute_tfidf(text), []
        for name, template in zip(templates, map(compute_tfidf, templates.values())):
            dot = sum(
                query[t] * template[t] for t in query.keys() & template
            ) / math.hypot(*template.values())
            if (cosine := dot / math.hypot(*query.values())) >= 0.7 and len(
                query.keys() & template
            ) >= 3:
                matches.append((-round(dot, 6), name, pytest.approx(cosine, abs=1e-6)))
        return min(matches)[1:] if matches else (None, None)

    lines = [" ".join([*rng.choices(terms, k=10), "z"]) for _ in range(300)]
    files_df = frame(
        spark, FILES_SCHEMA, [(n, "file", line) for n, line in enumerate(lines)]
    )
    result_df = scan_licenses(
        files_df, {name: [text] for name, text in templates.items()}, min_similarity=0.7
    )
    expected = [(n, *find_best_match(line)) for n, line in enumerate(lines)]
    assert collect_sorted_rows(result_df, "doc_id", "license", "similarity") == expected
    assert {row[1] for row in expected} == {None, "A", "B", "C"}


def test_empty_input(spark):
    assert scan_licenses(frame(spark, FILES_SCHEMA, [])).isEmpty()
