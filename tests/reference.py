"""Run reference SQL on DuckDB over the landed tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from epimart.plans.reference_sql import reference_sql

LANDED_TABLES = ("county_feed", "county_updates", "census_rows", "death_pages")


def duckdb_over(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, name):
    res = con.sql(reference_sql(name))
    return [c.lower() for c in res.columns], sorted(
        (tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def assert_same(spark_df, con, name):
    columns, expected = rows_of_sql(con, name)
    assert [c.lower() for c in spark_df.columns] == columns, name
    actual = rows_of_spark(spark_df)
    assert len(actual) == len(expected), f"{name}: {len(actual)} rows vs {len(expected)}"
    if actual != expected:
        present = set(actual)
        missing = [r for r in expected if r not in present][:3]
        raise AssertionError(f"{name}: rows of the reference missing from the job: {missing}")
