"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("2", "nan")
        return ("1", v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("1", v.isoformat())
    if isinstance(v, datetime.date):
        return ("1", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("1", tuple(_norm(x) for x in v))
    return ("1", v)


def _sort_key(row):
    return repr(tuple((k, round(v, 4) if isinstance(v, float) else v) for k, v in row))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in rows), key=_sort_key)


def _same(x, y) -> bool:
    if len(x) != len(y):
        return False
    for (ka, va), (kb, vb) in zip(x, y):
        if ka != kb:
            return False
        if isinstance(va, float) and isinstance(vb, (float, int)):
            if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif va != vb:
            return False
    return True


def assert_same_rows(spark_df, sql: str, data_dir: str, tables) -> None:
    """The Spark result and the DuckDB statement return the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir, tables)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a, e = normalized(spark_df.collect()), normalized(expected)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert _same(x, y), (x, y)
