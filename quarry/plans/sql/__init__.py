"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` reads the landed tables by name and returns exactly the
rows and columns of the query of the same name; the test suite runs both and
compares them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every SQL file in this folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
