"""Reference SQL (DuckDB dialect) stating what the queries return.

Each ``<query>.sql`` beside this module is written independently of the Spark code, over
views named like the landed tables. Shared building blocks live in ``_<name>.sql``
files; a query lists those it uses in a ``-- uses:`` line and they are prepended as
common table expressions, so every composed text is self-contained.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)


def _texts() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out


def _uses(text: str) -> list[str]:
    m = _USES.search(text)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(name: str, texts: dict[str, str] | None = None) -> str:
    """The self-contained SQL of one query."""
    texts = texts or _texts()
    order: list[str] = []

    def visit(block: str) -> None:
        for dep in _uses(texts[f"_{block}"]):
            visit(dep)
        if block not in order:
            order.append(block)

    for dep in _uses(texts[name]):
        visit(dep)
    body = _strip_comments(texts[name])
    if not order:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_strip_comments(texts['_' + b])}\n)" for b in order)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def sql_by_query() -> dict[str, str]:
    """Query name to its self-contained SQL."""
    texts = _texts()
    return {name: compose(name, texts) for name in texts if not name.startswith("_")}
