"""Run reference SQL in DuckDB over the raw Parquet tables and compare results."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

from souk.sources.raw import RAW_TABLES


def duckdb_result(source_dir: str, sql: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(source_dir, table + '.parquet')}')")
    return con.sql(sql)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duckdb_result(source_dir, sql)
    return rel.columns, rel.fetchall()


_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
          "BOOLEAN": "boolean", "DOUBLE": "double", "VARCHAR[]": "array<string>"}


def spark_type_of(duck_type: str) -> str:
    t = str(duck_type)
    return t.lower() if t.startswith("DECIMAL") else _TYPES.get(t, t)


def duckdb_types(source_dir: str, sql: str) -> list[str]:
    return [spark_type_of(t) for t in duckdb_result(source_dir, sql).types]


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(names, rows, columns=None) -> Counter:
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(normalize(r[i]) for i in idx) for r in rows)


def spark_bag(df, columns=None) -> Counter:
    rows = df.collect()
    return as_bag(df.columns, rows, columns)


def assert_same(df, source_dir: str, sql: str) -> None:
    names, rows = duckdb_rows(source_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    types = [f.dataType.simpleString() for f in df.schema]
    assert types == duckdb_types(source_dir, sql), list(zip(names, types, duckdb_types(source_dir, sql)))
    got, want = spark_bag(df), as_bag(names, rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
