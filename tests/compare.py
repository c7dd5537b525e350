"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["feed_messages", "topic_records", "archive_lines", "keyed_cells", "delivery_acks",
          "track_phrases", "geo_boxes"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (columns matched by name), else a description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if sorted(s_cols) != sorted(d_cols):
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    order = [d_cols.index(c) for c in s_cols]
    left = Counter(tuple(norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(norm(r[i]) for i in order) for r in d_rows)
    if left == right:
        return None
    only_s = list((left - right).elements())[:limit]
    only_d = list((right - left).elements())[:limit]
    return (f"{sum(left.values())} spark rows vs {sum(right.values())} duckdb rows; "
            f"cols {s_cols}\nonly in spark: {only_s}\nonly in duckdb: {only_d}")
