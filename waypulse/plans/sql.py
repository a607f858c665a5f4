"""DuckDB reference SQL for the named queries, run on the same tables to validate the Spark results.

Each file is named for what it computes. A ``{{name}}`` placeholder expands to the query in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL file as a self-contained query, recursively expanding placeholders into subqueries."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
