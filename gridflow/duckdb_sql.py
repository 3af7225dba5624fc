"""DuckDB statements that state what some queries return.

Each ``<name>.sql`` file beside the operators and plans is one self-contained
statement over the input tables registered as views under their own names.
They restate a query's result in plain SQL, independently of the Spark plan,
and the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = [Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql"]


def all_sql() -> dict[str, str]:
    """Statement text by query name."""
    out = {}
    for d in _DIRS:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
