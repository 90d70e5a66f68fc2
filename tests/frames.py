"""Helpers to compare a Spark result with SQL statements run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["match_rows", "athlete_rows", "doc_lines", "label_aliases", "country_aliases",
          "name_fixes", "api_responses", "stored_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # dates arrive as midnight timestamps from one engine and as dates from the other
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows())


def assert_same_rows(spark_df, expected: pd.DataFrame, max_show: int = 8) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a != b:
        only_a = list((a - b).elements())[:max_show]
        only_b = list((b - a).elements())[:max_show]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())}, sql {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}\ncolumns: {cols}")
