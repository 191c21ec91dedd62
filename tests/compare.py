"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

import duckdb

TABLES = ["taxi_fares", "fare_messages", "lake_trips", "offset_commits", "ingest_settings", "trip_sheets"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.8g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: Iterable[tuple], duck: list[tuple], columns: list[str]) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _same(x, y), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n spark {a}\n sql   {b}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    cols, duck = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], f"columns {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], duck, cols)
