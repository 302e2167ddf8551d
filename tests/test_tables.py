"""The table store: replacement keeps the old version on failure; appends happen once.

Deliveries here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from epimart.functions.casts import strict_cast
from epimart.sources import feeds
from epimart.sources.tables import TableStore

from test_parsing import delivery


def test_replace_round_trip_and_failed_write(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert store.replace(first, "bronze", "t").rows == 2
    assert sorted(map(tuple, store.read("bronze", "t").collect())) == [(1, "a"), (2, "b")]
    bad = spark.createDataFrame([("x",)], "v string").select(strict_cast("v", "bigint", "v").alias("k"))
    with pytest.raises(Exception):
        store.replace(bad, "bronze", "t")
    assert sorted(map(tuple, store.read("bronze", "t").collect())) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(3, "c")], "k long, v string")
    store.replace(second, "bronze", "t")
    assert [tuple(r) for r in store.read("bronze", "t").collect()] == [(3, "c")]


def deliveries(spark, batches):
    rows = [delivery(b, "01001", f"2022-02-{10 + i:02d}T00:00:00.000")
            for b in batches for i in range(3)]
    return feeds.county_updates_raw(spark.createDataFrame(rows, feeds.COUNTY_UPDATES_SCHEMA))


def test_epoch_units_skip_replays(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    df = spark.createDataFrame([(1,)], "x long")
    assert store.append_unit(df, "silver", "log", 0) is True
    assert store.append_unit(df, "silver", "log", 0) is False
    assert store.append_unit(df.select((F.col("x") + 1).alias("x")), "silver", "log", 1) is True
    assert sorted(r["x"] for r in store.read_units("silver", "log").collect()) == [1, 2]


def test_registered_table_follows_the_current_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace(spark.createDataFrame([(1,)], "k long"), "GOLD_TEST", "t")
    assert store.register("GOLD_TEST", "t") == "GOLD_TEST.t"
    assert [r["k"] for r in spark.table("GOLD_TEST.t").collect()] == [1]
    store.replace(spark.createDataFrame([(2,), (3,)], "k long"), "GOLD_TEST", "t")
    store.register("GOLD_TEST", "t")
    assert sorted(r["k"] for r in spark.table("GOLD_TEST.t").collect()) == [2, 3]
