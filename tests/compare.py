"""Compare a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from shelfline.sources.schemas import SOURCE_TABLES


def duckdb_rows(sql: str, root: str, **views: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables under ``root``, and ``views`` with the Parquet folder of each."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    for name, folder in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return str(decimal.Decimal(repr(v)).normalize())
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, root: str, **views: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root, **views)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows), normalise(d_rows)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
