"""Helpers to compare Spark results with DuckDB check SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "card_txns",
    "card_rules",
    "txn_messages",
    "rule_messages",
    "txn_avro_messages",
    "rule_avro_messages",
    "rule_lifecycle",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.sql("SET TimeZone = 'UTC'")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5):
    only_spark = list((spark_rows - sql_rows).elements())[:limit]
    only_sql = list((sql_rows - spark_rows).elements())[:limit]
    return only_spark, only_sql
