"""Single-node reference SQL (DuckDB dialect) whose results the exact corpus queries must match."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Return the SQL text of the named query."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
