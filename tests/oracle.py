"""Order-insensitive comparison of Spark rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table in ``folder``, named after it."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, float):
        return ("1nan",) if math.isnan(v) else ("2num", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("2num", float(v))
    return ("4", str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def differences(spark_rows, duck_rows) -> str | None:
    """None when both multisets of rows agree (numbers to about 1e-9), else a description."""
    left = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    right = sorted(tuple(_norm(v) for v in r) for r in duck_rows)
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {i}: {a} != {b}"
    return None
