"""Compare a Spark result with DuckDB running expected-result SQL over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def tables_dir(data_root: str, sf: str = "sf0.001") -> str:
    return os.path.join(data_root, sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False):
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cols, ref = duckdb_rows(sql, folder)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in spark_rows]
        want = [tuple(_norm(v) for v in r) for r in ref]
    else:
        got, want = normalized(spark_rows), normalized(ref)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
