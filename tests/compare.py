"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

from mercato.feeds import CHANGE_LOG, LANDED_EVENT_FILES, RAW_TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "mercato" / "plans" / "sql"
TABLES = RAW_TABLES + (LANDED_EVENT_FILES, CHANGE_LOG, "sync_epochs")


def query_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Comparable form: dates and times as ISO text, whole numbers as int, others to 9 digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return float(f"{f:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (x is None or (not isinstance(x, str) and pd.isna(x))) else _norm(x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same_rows(spark_df, expected: pd.DataFrame, ignore: tuple[str, ...] = ()) -> None:
    got = spark_rows(spark_df)
    columns = [c for c in got.columns if c not in ignore]
    assert list(expected.columns) == list(got.columns), (list(expected.columns), list(got.columns))
    a, b = _rows(got, columns), _rows(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs DuckDB {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
