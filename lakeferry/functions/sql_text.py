"""Helpers for preprocessing SQL from trusted clients. Full parsing is left to Spark."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from lakeferry.functions.arithmetic import to_naive_utc

_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""


def bind_statement(statement: str, table_name: str, alias: str, now: datetime) -> str:
    """Replace the table name with `alias` and CURRENT_TIMESTAMP with `now`, except in quotes."""
    pattern = (
        rf"{_QUOTED}|(?P<table>\b{re.escape(table_name)}\b)"
        r"|(?P<now>\bCURRENT_TIMESTAMP\b(?:\(\))?)"
    )
    bindings = {
        "table": alias,
        "now": f"TIMESTAMP_NTZ '{to_naive_utc(now).isoformat(' ')}'",
    }
    return re.sub(
        pattern, lambda m: bindings.get(m.lastgroup, m[0]), statement, flags=re.I | re.S
    )


def split_list(text: str) -> list[str]:
    """Split on commas outside quotes and parentheses."""
    parts, depth, start = [], 0, 0
    for token in re.finditer(rf"{_QUOTED}|[(),]", text, flags=re.S):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if token[0] == "," and depth == 0:
            parts.append(text[start : token.start()].strip())
            start = token.end()
    return [*parts, text[start:].strip()] if text else []


def parse_sort_terms(keys: str) -> list[tuple[str, bool]]:
    """Parse ORDER BY keys into `(expression, descending)` pairs."""
    matches = (
        re.fullmatch(r"(?is)(.*?)(?:\s(ASC|DESC))?", key) for key in split_list(keys)
    )
    return [(match[1], (match[2] or "").upper() == "DESC") for match in matches]


def make_names_unique(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate names, since JSON object keys must be unique."""
    unique: dict[str, None] = {}
    for name in names:
        while name in unique:
            name += "_"
        unique[name] = None
    return list(unique)
