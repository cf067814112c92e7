"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ratings", "users", "movies", "occupations", "play_log", "station_log", "station_loc",
          "web_log", "access_log", "text_lines", "people_lines", "blacklist", "part",
          "customer", "supplier"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    if hasattr(v, "timestamp"):
        return ("t", v.timestamp())
    return ("v", v)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    names = [column[0] for column in duck(tables_dir).execute(f"DESCRIBE {sql}").fetchall()]
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = rows_of(df)
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
