"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "products", "support_reps", "rep_credentials", "product_import", "customers", "tickets",
    "ticket_products", "ticket_assignments", "ticket_comments", "complaints_import", "file_nodes",
    "recall_campaigns",
]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, sql: str, source_dir: str, ordered: bool = False) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in srows]
        b = [tuple(_norm(v) for v in r) for r in drows]
    else:
        a, b = normalized(srows), normalized(drows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} reference rows; only spark: {only_s}; only reference: {only_d}"
        )
    return len(a)
