"""DuckDB reference SQL for independently verifying the queries that produce exact results.

The statements in ``sql/`` read the case tables as views. A ``${name}`` placeholder inlines another
statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_sql(name: str) -> str:
    """Load the SQL for ``name``, expanding placeholders recursively."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
