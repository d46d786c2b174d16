"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement is a ``.sql`` file in ``sql/`` named after its query and runs
over views named after the crawl tables.  The test suite runs both sides
over the same tables and compares the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
