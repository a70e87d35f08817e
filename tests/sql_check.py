"""Compare a query's Spark result with its plain-SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from souk.sources.schemas import LOAD_ORDER


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOAD_ORDER:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, ordered: bool):
    out = [tuple(_norm(v) for v in r) for r in rows]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                     for x in r))
    return out


def close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def first_difference(a, b):
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not close([ra], [rb]):
            return i, ra, rb
    return len(a), len(a), len(b)
