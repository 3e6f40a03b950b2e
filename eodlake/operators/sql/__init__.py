"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

``common.sql`` defines the shared layers as a ``WITH`` list over the delivered
tables ``bar_files``, ``bar_lines`` and ``sector_map``; each ``<query>.sql``
file completes it with that query's result. The tests run these statements
in DuckDB over the same Parquet files and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def reference_sql(name: str) -> str:
    """The full reference statement of query ``name``."""
    return (_HERE / "common.sql").read_text() + (_HERE / f"{name}.sql").read_text()
