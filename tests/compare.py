"""Compare a DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _coarse(row):
    return tuple(f"{v:.5g}" if isinstance(v, float) else str(v) for v in row)


def _close(left, right) -> bool:
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, drop: tuple[str, ...] = ()) -> int:
    """Assert ``df`` (minus ``drop`` columns) and the SQL result hold the same rows."""
    if drop:
        df = df.drop(*drop)
    got = normalized(df.collect())
    con = duck_connection(data_dir)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    want = normalized(result.fetchall())
    assert names == df.columns, f"columns differ: {names} vs {df.columns}"
    missing = want - got
    extra = got - want
    if missing and sum(missing.values()) == sum(extra.values()):
        # Sums of doubles may differ in the last digits with the order of addition.
        if _close(sorted(missing.elements(), key=_coarse), sorted(extra.elements(), key=_coarse)):
            return sum(want.values())
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
