"""SQL statements (DuckDB dialect) stating what some jobs return, over the raw
tables registered as views under their own names. The test suite runs them and
compares with the Spark jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
