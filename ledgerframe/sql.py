"""Reference SQL kept beside the jobs, for checking results with DuckDB.

Each ``<job>.sql`` file in ``ledgerframe/plans`` or ``ledgerframe/streaming``
states, in DuckDB SQL over the raw tables (one view per table name), what the
job of that name returns. The test-suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "plans", Path(__file__).parent / "streaming"]


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
