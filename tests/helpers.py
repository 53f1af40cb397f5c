"""Comparing Spark results with DuckDB statements and with plain Python."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def canon(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples, with nulls as None and bytes as hex, for order-free comparison."""
    rows = []
    for rec in df.astype(object).where(df.notna(), None).itertuples(index=False):
        rows.append(tuple(v.hex() if isinstance(v, (bytes, bytearray)) else v for v in rec))
    return sorted(rows, key=repr)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = canon(got), canon(want)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:5]


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toPandas(), duck(data_dir).execute(sql).df())
