"""Single-node reference SQL (DuckDB dialect) whose results each query must match.

Each file is named after what it computes. A ``{name}`` placeholder expands to ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders so it depends only on the input tables."""
    template = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{statement(match[1])})", template
    )
