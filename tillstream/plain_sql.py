"""Reference SQL implementations of the queries, in the DuckDB dialect.

They are written for clarity rather than scale. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_plain_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` from one of the subpackages as a self-contained statement."""
    return expand_uses_directives(_files()[name].read_text(encoding="utf-8"))


def expand_uses_directives(sql: str) -> str:
    """Expand a ``-- uses: a, b as c`` line into CTEs ``a`` and ``c`` from statements a and b."""
    directive = _USES_DIRECTIVE_PATTERN.search(sql)
    if directive is None:
        return sql
    dependencies = [entry.split(" as ") for entry in directive[1].split(", ")]
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_plain_sql(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def has_plain_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``. Approximations and models have none."""
    return name in _files()


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
