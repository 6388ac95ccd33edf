"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("dat_files", "rom_chunks", "local_files", "local_files_before", "processed_files", "db_metadata")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, con, sql: str, label: str = "") -> None:
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols, f"{label}: columns {s_cols} != {d_cols}"
    if s_rows != d_rows:
        extra = list((s_rows - d_rows).items())[:5]
        missing = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"{label}: {sum(s_rows.values())} rows vs {sum(d_rows.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
