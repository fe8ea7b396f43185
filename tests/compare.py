"""Comparing Spark results with DuckDB statements as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("rsvp_feed", "rsvp_index", "group_profile_responses", "group_event_responses")


def normalise(value):
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _sorted(rows):
    return sorted((normalise(r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.sql(sql)
    index = [rel.columns.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rel.fetchall()]


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    columns = df.columns
    got = _sorted(df.collect())
    want = _sorted(duckdb_rows(data_dir, sql, columns))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
