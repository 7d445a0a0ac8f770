"""Compare Spark results with SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd


class Expected:
    """Rows returned by DuckDB, with Python values as Arrow gives them."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck(source_dir: str, sql: str) -> Expected:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        table = con.sql(sql).to_arrow_table()
    finally:
        con.close()
    rows = [tuple(r[c] for c in table.column_names) for r in table.to_pylist()]
    return Expected(table.column_names, rows)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected: Expected, ordered: bool = False) -> None:
    got = rows_of_spark(spark_df)
    want = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
