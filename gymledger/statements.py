"""Plain SQL statements of what the reports return, kept beside the operators
as ``<name>.sql`` files and used to cross-check them on another engine.

A statement may embed another as a subquery with ``{{other_name}}``, or
with some of its table names replaced, ``{{other_name | enrollments=merged}}``;
the statements read the snapshot tables by their table names.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)((?:\s*\|\s*\w+=\w+)*)\}\}")


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def expand(text: str) -> str:
    """Replace every ``{{name}}`` include in ``text`` by that statement."""
    files = _files()

    def nested(text: str, depth: int = 0) -> str:
        if depth > 5:
            raise ValueError("statement includes nest too deeply")
        def include(m: re.Match) -> str:
            body = nested(files[m.group(1)].read_text(), depth + 1)
            for swap in filter(str.strip, m.group(2).split("|")):
                old, new = (s.strip() for s in swap.split("="))
                body = re.sub(rf"\b{old}\b", new, body)
            return "(" + body + ")"

        return _INCLUDE.sub(include, text)

    return nested(text)


def statement(name: str) -> str:
    return expand(_files()[name].read_text())


def statements() -> dict[str, str]:
    return {name: statement(name) for name in sorted(_files())}
