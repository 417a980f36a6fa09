"""Load the DuckDB reference SQL of a query.

A ``{{other}}`` marker in a file is replaced by the SQL of query ``other``
as a parenthesised subquery, so shared steps (such as the cleaned document
table) are written once.
"""

from __future__ import annotations

import pathlib
import re

_ROOT = pathlib.Path(__file__).parent
_MARK = re.compile(r"\{\{(\w+)\}\}")


def _index() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str:
    files = _index()

    def expand(n: str, seen: tuple[str, ...]) -> str:
        if n in seen:
            raise ValueError(f"include cycle at {n}")
        text = files[n].read_text().strip().rstrip(";")
        return _MARK.sub(lambda m: "(" + expand(m.group(1), seen + (n,)) + ")", text)

    return expand(name, ())


def names() -> list[str]:
    """Names of all queries that have reference SQL (parts start with ``_``)."""
    return sorted(n for n in _index() if not n.startswith("_"))
