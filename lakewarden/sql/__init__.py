"""DuckDB SQL stating what a query returns, over the input tables registered
as views under their own names. Tests compare each Spark query with its SQL.

Each ``<query>.sql`` file here is the independent statement of one query's
result; :func:`reference_sql` returns them by name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
