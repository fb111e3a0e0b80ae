"""Compare a Spark DataFrame with DuckDB rows as multisets, doubles within a tolerance."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("page_records", "dump_files", "run_files")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def relative_key(rows, scale_cols: dict[int, float]):
    """Scale float columns (e.g. by N) so rounding compares relative precision."""
    out = []
    for r in rows:
        r = list(r)
        for i, s in scale_cols.items():
            if r[i] is not None:
                r[i] = r[i] * s
        out.append(tuple(r))
    return out


def diff(spark_rows, duck_rows, digits: int = 9) -> tuple[list, list]:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    return list((a - b).elements()), list((b - a).elements())
