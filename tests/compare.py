"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from areapulse.sources.schemas import SOURCES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(columns, records):
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    rel = con.sql(sql)
    sql_cols = list(rel.columns)
    cols = columns or sql_cols
    expected = rows_of(cols, [dict(zip(sql_cols, t)) for t in rel.fetchall()])
    got = rows_of(cols, [r.asDict() for r in spark_df.select(*cols).collect()])
    if got != expected:
        missing = expected - got
        extra = got - expected
        raise AssertionError(
            f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
            f"missing: {list(missing)[:5]}\nextra: {list(extra)[:5]}"
        )
