"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["item_source", "item_sink", "item_messages", "offset_commits", "word_stream"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows):
    a = sorted(spark_rows, key=repr)
    b = sorted(duck_rows, key=repr)
    missing = [r for r in b if r not in a][:5]
    extra = [r for r in a if r not in b][:5]
    assert len(a) == len(b) and not missing and not extra, (
        f"spark {len(a)} rows, reference {len(b)} rows; missing {missing}; unexpected {extra}"
    )
