"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import json
import os

import duckdb
import datetime as dt


def duck(root: str, sql: str) -> "Rows":
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


class Rows:
    """Result rows of DuckDB with their column names."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal,)):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_duck(res: "Rows", cols: list[str]) -> list[tuple]:
    idx = [res.columns.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in res.rows]


def rows_of_spark(df, cols: list[str]) -> list[tuple]:
    pdf = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return pdf


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same(spark_df, duck_df, json_cols: tuple[str, ...] = ()):
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a = rows_of_spark(spark_df, cols)
    b = rows_of_duck(duck_df, cols)
    if json_cols:
        idx = [cols.index(c) for c in json_cols]
        a = [tuple(json.loads(x) if i in idx and x is not None else x for i, x in enumerate(r)) for r in a]
        b = [tuple(json.loads(x) if i in idx and x is not None else x for i, x in enumerate(r)) for r in b]
        a = [tuple(json.dumps(x, sort_keys=True) if i in idx else x for i, x in enumerate(r)) for r in a]
        b = [tuple(json.dumps(x, sort_keys=True) if i in idx else x for i, x in enumerate(r)) for r in b]
    a.sort(key=_key)
    b.sort(key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y or all(map(_close, x, y)), f"{x} != {y}"


def _close(u, v):
    """Equal, or floats that were rounded to either side of the same value."""
    return u == v or (isinstance(u, float) and isinstance(v, float) and abs(u - v) < 1.5e-6)
