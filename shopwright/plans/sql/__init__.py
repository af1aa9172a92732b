"""Reference SQL for DuckDB: one file per job, named after what it computes.

Each statement reads the raw sources as views named after them (shop_orders, ...) and states
what the Spark job of the same name returns; the tests compare the two.

Statements under ``positional/`` number rows in file order, so they read views that also carry
each row's 0-based file position as a ``position`` column.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}


def positional_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over views that carry a ``position`` column."""
    return {p.stem: p.read_text() for p in sorted((HERE / "positional").glob("*.sql"))}
