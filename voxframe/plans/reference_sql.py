"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file reads the corpus tables as views named after
them and returns the job's columns. The tests run both and compare rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
