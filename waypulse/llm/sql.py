"""DuckDB reference queries for some corpus reports, used to validate the Spark results on the same tables."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Read ``<name>.sql`` from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
