"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job.

Each file reads the tables registered as views under their table names and is
used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
