"""Versions of county reports and the state report's past figures (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from epimart.plans.revisions import as_known_at, county_revisions, state_report_vintages
from epimart.plans.updates import merge_county_updates

BASE = ("county string, county_fips string, state string, county_population long, health_service_area string, "
        "covid_cases_per_100k double, covid_hospital_admissions_per_100k double, covid_inpatient_bed_utilization double, "
        "covid_19_community_level string, date_updated date")
DAY = dt.date(2022, 2, 24)


def row(fips, cases, state="Alabama", date=DAY):
    return ("Alder County", fips, state, None, "North", cases, None, 2.0, "Low", date)


def at(batch):
    return dt.datetime(2025, 1, batch)


@pytest.fixture(scope="module")
def deliveries():
    base = [row("1", 5.0), row("1", 5.0), row("1", 7.0), row("2", 1.0), row("3", None), row("4", 4.0, None)]
    updates = [(1, row("1", 7.0)), (1, row("1", 5.0)),                   # the same set: no version
               (2, row("1", 5.0)), (2, row("1", 5.0)),                   # one row less
               (3, row("1", 5.0)),                                       # again
               (2, row("2", 3.0)), (4, row("2", 1.0)),                   # there and back
               (3, row("4", 4.0)), (5, row("4", 4.0, "Alaska")),         # a state that moves
               (2, row("5", 9.0)), (4, row("5", None, date=None))]       # new reports
    return base, updates


@pytest.fixture(scope="module")
def tables(spark, deliveries):
    base, updates = deliveries
    typed = [(*r, batch, at(batch)) for batch, r in updates]
    random.Random(1).shuffle(typed)
    return (spark.createDataFrame(base, BASE),
            spark.createDataFrame(typed, f"{BASE}, batch_id long, delivered_at timestamp").repartition(3))


def test_versions_are_those_that_change_something(tables):
    found = {(r.county_fips, r.covid_cases_per_100k, r.state, r.valid_from, r.valid_to) for r in county_revisions(*tables).collect()}
    assert found == {
        ("1", 5.0, "Alabama", None, at(2)), ("1", 7.0, "Alabama", None, at(2)), ("1", 5.0, "Alabama", at(2), None),
        ("2", 1.0, "Alabama", None, at(2)), ("2", 3.0, "Alabama", at(2), at(4)), ("2", 1.0, "Alabama", at(4), None),
        ("3", None, "Alabama", None, None), ("4", 4.0, None, None, at(3)), ("4", 4.0, "Alabama", at(3), at(5)),
        ("4", 4.0, "Alaska", at(5), None), ("5", 9.0, "Alabama", at(2), None), ("5", None, "Alabama", at(4), None)}


def test_current_versions_are_the_merged_table(tables):
    base, updates = tables
    history = county_revisions(base, updates)
    current = history.where("valid_to is null").select(*base.columns)
    merged = merge_county_updates(base, updates).select(*base.columns).distinct()
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0
    again = county_revisions(base, updates.unionAll(updates))
    assert again.exceptAll(history).count() == history.exceptAll(again).count() == 0


def test_any_past_table_can_be_had(tables):
    history = county_revisions(*tables)
    first = as_known_at(history)
    assert first.exceptAll(tables[0].distinct()).count() == 0 and first.count() == 5
    then = {(r.county_fips, r.covid_cases_per_100k) for r in as_known_at(history, F.lit(at(3))).collect()}
    assert then == {("1", 5.0), ("2", 3.0), ("3", None), ("4", 4.0), ("5", 9.0)}


def test_vintages_follow_each_change(tables):
    history = county_revisions(*tables)
    found = {(r.state, r.date_updated, r.valid_from): (r.avg_cases_per_100k, r.avg_bed_utilization, r.county_count)
             for r in state_report_vintages(history).collect()}
    entries, expected = history.where("state is not null").collect(), {}
    for state, date in {(e.state, e.date_updated) for e in entries}:
        own = [e for e in entries if (e.state, e.date_updated) == (state, date)]
        for moment in {e.valid_from for e in own} | {e.valid_to for e in own if e.valid_to}:
            valid = [e for e in own if (e.valid_from is None or (moment and e.valid_from <= moment))
                     and (moment is None or e.valid_to is None or e.valid_to > moment)]
            mean = lambda values: sum(values) / len(values) if values else None
            expected[state, date, moment] = (mean([e.covid_cases_per_100k for e in valid if e.covid_cases_per_100k is not None]),
                                             mean([2.0 for _ in valid]), len({e.county_fips for e in valid}))
    assert found == expected and found["Alabama", DAY, None] == (13 / 3, 2.0, 3)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_county_rows_are_dealt_out_once_and_by_report(tables):
    plan = plan_of(county_revisions(*tables))
    assert re.findall(r"Exchange (\w+)\((\w+)#\d+, (\w+)#", plan) == [("hashpartitioning", "county_fips", "_day")]
    assert "Join" not in plan


def test_deliveries_without_a_time_belong_to_the_staged_version(spark):
    base = spark.createDataFrame([row("1", 5.0), row("2", 1.0), row("2", 1.0)], BASE)
    typed = [(*row("1", 5.0), 1, None), (*row("1", 6.0), 1, None), (*row("1", 6.0), 2, at(2)), (*row(None, 3.0), 2, at(2))]
    later = spark.createDataFrame(typed, f"{BASE}, batch_id long, delivered_at timestamp")
    found = sorted(((r.county_fips, r.covid_cases_per_100k, r.valid_from, r.valid_to) for r in county_revisions(base, later).collect()), key=str)
    assert found == [("1", 5.0, None, at(2)), ("1", 5.0, None, at(2)), ("1", 6.0, None, at(2)), ("1", 6.0, at(2), None),
                     ("2", 1.0, None, None)]
    assert county_revisions(base.limit(0), later.limit(0)).count() == 0


def test_sums_are_taken_once_for_both_ends_of_a_version(tables):
    history = county_revisions(*tables)
    scans = plan_of(history).count("Scan")
    assert plan_of(state_report_vintages(history)).count("Scan") == 2 * scans  # for the measures and for the counties


def test_measures_are_summed_without_a_row_for_each_county(tables):
    plan = plan_of(state_report_vintages(county_revisions(*tables)))
    assert re.search(r"keys=\[state#\d+, date_updated#\d+, valid_from#\d+, valid_to#\d+\], functions=\[partial_sum", plan)
