"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL with every ``<name>.parquet`` of ``tables_dir`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, f"{x:.3f}") if isinstance(x, float) else (1, str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(x) for x in rec) for rec in pdf[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_rows_equal(got: list[tuple], want: list[tuple]):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_same(spark_df, sql: str, tables_dir: str):
    """The Spark result has the SQL result's columns and rows (any order)."""
    got = spark_df.toPandas()
    want = duck(sql, tables_dir)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    columns = list(got.columns)
    assert_rows_equal(rows_of(got, columns), rows_of(want, columns))
