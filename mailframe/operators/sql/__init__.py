"""Reference SQL for DuckDB, one file per query it can state, named after the query.

Each file reads the archive tables registered as views under their own
names (``stored_emails``, ``raw_contacts``...).  The tests run them next to
the Spark jobs and compare the results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
