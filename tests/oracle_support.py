"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v).normalize()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got_cols = [c.lower() for c in rel.columns]
    assert got_cols == [c.lower() for c in columns], (got_cols, columns)
    return rel.fetchall()


def assert_same(spark_df, tables_dir: str, sql: str):
    columns = spark_df.columns
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(duck_rows(tables_dir, sql, columns))
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} duckdb={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")
