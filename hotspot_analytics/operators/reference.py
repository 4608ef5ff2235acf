"""Independent SQL statements (DuckDB dialect) that state what some jobs return.

Each ``sql/<job>.sql`` file runs over views named after the tables and must give the rows the
job of that name gives; the tests compare them.  They are a check, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
