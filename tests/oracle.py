"""Compare Spark results with DuckDB over the same Parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    got = normalize(spark_df.collect())
    want = normalize(duckdb_rows(sql, tables_dir))
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g!r} != duckdb {w!r}"
    return len(got)
