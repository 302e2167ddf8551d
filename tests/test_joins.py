"""Dealing rows out to tasks (rows made up for the tests)."""

from __future__ import annotations

from epimart.operators.joins import ROWS_PER_TASK, deal_out
from epimart.plans import build
from tests.worked_example import models


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(1000).withColumnRenamed("id", "county")
    assert deal_out(rows, ["county"], 1000).rdd.getNumPartitions() <= 4
    assert deal_out(rows, ["county"], 9 * ROWS_PER_TASK + 1).rdd.getNumPartitions() == 10


def test_a_large_county_series_gives_the_same_summary(spark, monkeypatch):
    expected = sorted(models(spark).state_date_summary.collect(), key=str)
    monkeypatch.setattr(build, "DEALT_OUT_ABOVE_ROWS", 1)
    dealt = models(spark).state_date_summary
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(dealt.collect(), key=str) == expected
