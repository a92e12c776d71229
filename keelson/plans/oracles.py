"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<query>.sql`` file beside this module computes the named job's result over the
raw tables registered as views under their own names.  Tests compare the Spark job with
it; jobs whose result SQL cannot state have no file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_for(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
