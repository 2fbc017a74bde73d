"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
TABLES = [
    "plays", "imported_plays", "log_lines", "players", "levels", "player_inserts", "manifests", "remote_files",
    "partial_downloads", "customer", "nation", "lineitem", "events", "pages",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        row = []
        for f, v in zip(df.schema.fields, r):
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) and v is not None:
                row.append(("ts", v))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df: DataFrame, con, sql: str, ordered: bool = False) -> None:
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
            f"extra {list(extra.items())[:3]}"
        )
