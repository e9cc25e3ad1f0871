"""Helpers to compare query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def normalise(rows, digits: int = 6):
    return _sorted([tuple(_norm_value(x, digits) for x in row) for row in rows])


def spark_rows(df, digits: int = 6):
    return normalise([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, columns, digits: int = 6):
    cols = ", ".join(f'"{c}"' for c in columns)
    return normalise(con.execute(f"SELECT {cols} FROM ({sql})").fetchall(), digits)


def duck_connection(tables_dir: str, names):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
