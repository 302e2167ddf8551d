"""Stretches at the High level, and the status of the feeds (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from epimart.plans import quality
from epimart.plans.trends import county_high_level_spells


def day(n):
    return dt.date(2022, 1, 6) + dt.timedelta(7 * n)


def test_spells_are_runs_of_high_reports(spark):
    rows = [("1", day(0), "Low", 900.0, None), ("1", day(1), "High", 5.0, 2.0), ("1", day(1), "High", 5.0, 2.0), ("1", day(2), None, 99.0, None),
            ("1", day(4), "Low", 1.0, 3.0), ("1", day(4), "High", 7.0, None), ("1", day(5), " High", 800.0, 9.0), ("1", day(6), "Medium", 1.0, 1.0),
            ("1", day(7), "High", None, None), ("1", day(8), None, 500.0, 5.0), ("2", day(0), "High", 1.0, 1.0), ("2", day(1), "Low", 2.0, 2.0),
            ("3", day(0), "high", 1.0, 1.0)]
    county = spark.createDataFrame(rows, "county_fips string, date_updated date, covid_19_community_level string, "
                                         "covid_cases_per_100k double, covid_hospital_admissions_per_100k double")
    assert {tuple(r) for r in county_high_level_spells(county).collect()} == {
        ("1", day(1), day(4), 2, 99.0, 3.0, False), ("1", day(7), day(7), 1, None, None, True), ("2", day(0), day(0), 1, 1.0, 1.0, False)}


def test_status_is_the_gravest_failure(spark):
    checks = spark.createDataFrame([("a", "error", 0), ("a", "warn", 3), ("b", "error", 1), ("b", "error", 2), ("b", "warn", 1)],
                                   "model string, severity string, failures long")
    table = spark.range(4)
    dates = spark.createDataFrame([(day(0),), (day(1),), (None,)], "date date")
    loads = spark.createDataFrame([(dt.datetime(2022, 1, 20, 23, 30),), (None,)], "at timestamp")
    found = {r.table_name: tuple(r)[1:] for r in quality.quality_status(
        {"A": ("a", table, dates), "B": ("b", table, None), "C": ("c", table.where("false"), dates)},
        {"A": loads, "B": loads, "C": loads.where("false")}, checks).collect()}
    at = dt.datetime(2022, 1, 20, 23, 30)
    assert found == {"A": (4, at, day(1), 7, 0, 3, "warn"), "B": (4, at, None, None, 3, 1, "error"), "C": (0, None, day(1), None, 0, 0, "pass")}
