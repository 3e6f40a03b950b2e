"""Helpers for checking jobs against reference results.

``reference_connection`` opens the delivered tables in DuckDB under their
table names, so the reference SQL of :mod:`eodlake.operators.sql` can run
beside the Spark jobs; ``frame_difference`` compares two results as
unordered bags of rows, with a tolerance for floating-point noise.
"""

from __future__ import annotations

import math

import pandas as pd

TABLES = ["bar_files", "bar_lines", "sector_map"]


def reference_connection(root: str):
    """An in-process DuckDB connection with views over the delivered tables."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    return con


def _hashable(v):
    """Lists and arrays (such as array columns) as tuples, so rows can be sorted and compared."""
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist") and not pd.api.types.is_scalar(v):
        return tuple(v.tolist())
    return v


def _missing(v) -> bool:
    return v is None or (pd.api.types.is_scalar(v) and pd.isna(v))


def _same(x, y, rel_tol: float) -> bool:
    if _missing(x) or _missing(y):
        return _missing(x) and _missing(y)
    if isinstance(x, float) or isinstance(y, float):
        try:
            return math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=rel_tol)
        except (TypeError, ValueError):
            return False
    return x == y


def frame_difference(actual: pd.DataFrame, expected: pd.DataFrame, rel_tol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows in any order, else a short reason."""
    if list(actual.columns) != list(expected.columns):
        return f"columns {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"{len(actual)} rows != {len(expected)} rows"
    actual, expected = actual.copy(), expected.copy()
    for c in actual.columns:
        a_dt = pd.api.types.is_datetime64_any_dtype(actual[c])
        e_dt = pd.api.types.is_datetime64_any_dtype(expected[c])
        if a_dt != e_dt:  # a DATE on one side, a midnight timestamp on the other
            side = actual if a_dt else expected
            side[c] = side[c].dt.date.astype(object).where(side[c].notna(), None)
    a = actual.map(_hashable)
    e = expected.map(_hashable)
    cols = list(a.columns)

    def key(s):
        return s.map(lambda v: (0, "") if _missing(v) else (1, str(v)))

    a = a.sort_values(cols, key=key).reset_index(drop=True)
    e = e.sort_values(cols, key=key).reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if not _same(x, y, rel_tol):
                return f"column {c} row {i}: {x!r} != {y!r}"
    return None
