"""Compare a DataFrame with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(table_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(table_dir, name)}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, table_dir: str) -> None:
    got = normalized(df.collect())
    want = normalized(duck(table_dir).execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:3]
        missing = [r for r in want if r not in got_set][:3]
        raise AssertionError(f"first differences: got {extra} want {missing}")
