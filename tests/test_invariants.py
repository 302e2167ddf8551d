"""Invariants on the smallest landed data set: a repeated refresh changes nothing, the
census join keeps one row per county row, the poverty report equals the mean over the
literal state-by-state pairing, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epimart.plans import models as m
from epimart.plans import reports
from epimart.plans.build import MART_MODELS, Models
from epimart.plans.pipeline import GOLD, full_refresh
from epimart.sources.tables import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def mo(spark, small_dir):
    return Models.from_landing(spark, small_dir)


def test_second_refresh_changes_nothing(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = full_refresh(spark, small_dir, store, raise_on_error=False)
    marts_first = {n: rows(store.read(GOLD, n)) for n in MART_MODELS}
    checks_first = rows(first.checks)
    second = full_refresh(spark, small_dir, store, raise_on_error=False)
    assert rows(second.checks) == checks_first
    assert {n: rows(store.read(GOLD, n)) for n in MART_MODELS} == marts_first
    assert second.succeeded is False  # NULL case rates fail an error-level rule


def test_census_join_keeps_county_rows(mo):
    assert mo.int_county_with_demographics.count() == mo.stg_county_covid.count()


def test_poverty_report_equals_mean_over_the_pairing(mo):
    year = 2021
    v = mo.mart_demographic_vulnerability.where(
        F.col("state").isNotNull() & (F.year("week_ending_date") == year))
    g = mo.mart_geographic_analysis.where(F.year("date_updated") == year)
    paired = v.select("state", "poverty_pct").join(
        g.select("state", "covid_cases_per_100k"), "state")
    literal = {r["state"]: (r["p"], r["c"]) for r in paired.groupBy("state").agg(
        F.avg("poverty_pct").alias("p"), F.avg("covid_cases_per_100k").alias("c")).collect()}
    report = {r["state"]: (r["avg_poverty_pct"], r["avg_cases_per_100k"])
              for r in reports.poverty_vs_cases(mo.mart_demographic_vulnerability,
                                                mo.mart_geographic_analysis, year).collect()}
    assert set(report) == set(literal)
    for state, (p, c) in report.items():
        lp, lc = literal[state]
        assert (p is None and lp is None) or abs(p - lp) < 1e-9
        assert abs(c - lc) < 1e-9


def test_results_do_not_depend_on_partitioning(mo):
    county = mo.int_county_with_demographics
    base = rows(m.state_date_summary(county))
    for n in (1, 7, 23):
        assert rows(m.state_date_summary(county.repartition(n))) == base
    rolling = rows(m.rolling_case_rate(county))
    assert rows(m.rolling_case_rate(county.repartition(5))) == rolling


def test_refresh_fails_on_an_error_level_check_after_writing(spark, small_dir, scratch_dir):
    from epimart.plans.pipeline import AUDIT, RefreshFailed
    store = TableStore(spark, scratch_dir)
    with pytest.raises(RefreshFailed, match="stg_county_covid.covid_cases_per_100k"):
        full_refresh(spark, small_dir, store)
    # the marts and the check results were written before the run failed
    assert all(store.exists(GOLD, n) for n in MART_MODELS)
    statuses = {r["status"] for r in store.read(AUDIT, "not_null_checks").collect()}
    assert statuses == {"pass", "warn", "error"}
