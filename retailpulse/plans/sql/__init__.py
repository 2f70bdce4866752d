"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for what it computes and reads the tables as views named
after them.  The test suite runs them in DuckDB and compares with the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
