"""Reference SQL of the queries whose result SQL can state, for checking them.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables registered
as views under their names; it computes what the query of the same name
returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
