"""State summaries from published marts (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from epimart.plans.serving import COUNTIES, GOLD, KPIS, VULNERABILITY, ReportCache
from epimart.sources.tables import TableStore

FIRST, LAST = dt.date(2022, 2, 26), dt.date(2022, 3, 5)


@pytest.fixture
def store(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    weeks = [("Alabama", FIRST, 40, 200000, "High Risk"), ("Alabama", LAST, None, 200000, "Low Risk"), ("Guam", LAST, None, 0, "Low Risk")]
    indicators = [("Alabama", FIRST, "Severe Excess"), ("Alabama", LAST, "High Excess"), ("Alabama", LAST, "High Excess")]
    counties = [("Alabama", FIRST, 90.0), ("Alabama", LAST, 10.0), ("Alabama", LAST, 20.0), (None, LAST, 1.0)]
    for name, rows, schema in (
            (VULNERABILITY, weeks, "state string, week_ending_date date, covid_19_deaths long, total_population long, vulnerability_tier string"),
            (KPIS, indicators, "state string, week_ending_date date, excess_death_tier string"),
            (COUNTIES, counties, "state string, date_updated date, covid_cases_per_100k double")):
        store.replace(spark.createDataFrame(rows, schema), GOLD, name)
        store.register(GOLD, name)
    return store


def test_summary_takes_the_latest_week_and_report(spark, store):
    found = {r.state: tuple(r)[1:] for r in ReportCache(spark, store).state_summary().collect()}
    assert found == {"Alabama": (40, 200000, 20.0, LAST, None, "High Excess", "Low Risk", LAST, 15.0),
                     "Guam": (None, 0, None, LAST, None, None, "Low Risk", None, None)}


def test_results_last_until_a_mart_is_replaced(spark, store):
    cache = ReportCache(spark, store)
    first = cache.state_summary("Alabama")
    assert [r.avg_cases_per_100k for r in first.collect()] == [15.0]
    assert cache.state_summary("Alabama") is first and cache.state_summary("Guam") is not first
    rows = spark.createDataFrame([("Alabama", LAST, 50.0)], "state string, date_updated date, covid_cases_per_100k double")
    store.replace(rows, GOLD, COUNTIES)  # as another session would: the catalog is not told
    assert [r.avg_cases_per_100k for r in cache.state_summary("Alabama").collect()] == [50.0]
