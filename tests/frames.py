"""Helpers that compare Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v, places: int = 6):
    """A comparable form of a cell: decimals and floats rounded, dates as text."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), places)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, columns=None):
    """The rows of a Spark DataFrame as sorted tuples of normalized cells."""
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def duckdb_rows(folder: str, sql: str, columns):
    """Rows of ``sql`` run by DuckDB over the Parquet tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    got = cur.fetchall()
    assert sorted(names) == sorted(columns), (names, columns)
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in got), key=_key)


def assert_same_rows(actual, expected):
    if actual != expected:
        a, e = set(actual), set(expected)
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; "
                             f"unexpected {sorted(a - e, key=_key)[:3]}; missing {sorted(e - a, key=_key)[:3]}")


def table(spark, name: str, rows: list[dict]):
    """A typed DataFrame of table ``name`` from partial rows; absent columns are NULL."""
    from tendero.sources.schemas import SCHEMAS, ddl
    cols = [c for c, _ in SCHEMAS[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl(name))
