"""Reference SQL for the jobs that SQL can state exactly.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
written for DuckDB over the stored tables registered as views under their
table names. The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict:
    """Job name -> SQL text, for every reference query shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
