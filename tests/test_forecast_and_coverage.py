"""Forecast, reporting gaps, reconciled deaths and disparities, on rows worked out by hand (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epimart.plans import coverage, disparities
from epimart.plans.build import Models
from epimart.plans.forecast import forecast_county_admissions


def day(n):
    return dt.date(2022, 1, 3) + dt.timedelta(n)  # a Monday and later


def test_forecasts_beat_the_last_value_and_never_look_ahead(spark, small_dir):
    county = Models.from_landing(spark, small_dir).stg_county_covid
    found = forecast_county_admissions(county).cache()
    errors = found.where("actual is not null").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("baseline") - F.col("actual")))).first()
    assert errors[0] <= 0.9 * errors[1]
    assert found.where("predicted is null or predicted < 0 or isnan(predicted)").count() == 0
    last = found.agg(F.max("week_start")).first()[0]
    assert found.agg(F.min("week_start")).first()[0] == last - dt.timedelta(7 * 53)
    # Other values from a moment on leave earlier forecasts as they were.
    moment = last - dt.timedelta(7 * 20)
    later = county.withColumn("covid_hospital_admissions_per_100k", F.when(
        F.col("date_updated") >= moment, 1000.0).otherwise(F.col("covid_hospital_admissions_per_100k")))
    known = lambda df: df.where(F.col("week_start") < moment + dt.timedelta(14)).select("county_fips", "week_start", "baseline", "predicted")
    changed = forecast_county_admissions(later)
    assert known(changed).exceptAll(known(found)).count() == 0 and known(found).count() > 100


def test_forecast_without_neighbours(spark):
    rows = [("1", day(0), 4.0), ("1", day(3), 6.0), ("1", day(14), 8.0), ("1", day(21), None), ("2", day(14), 0.0)]
    county = spark.createDataFrame(rows, "county_fips string, date_updated date, covid_hospital_admissions_per_100k double")
    found = {(r.county_fips, r.week_start): (r.baseline, r.actual) for r in forecast_county_admissions(county).collect()}
    assert found == {("1", day(14)): (5.0, 8.0), ("1", day(28)): (8.0, None), ("2", day(28)): (0.0, None)}
    assert forecast_county_admissions(county.where("false")).count() == 0


def test_gaps_are_runs_of_missing_weeks(spark):
    schema = "county_fips string, date_updated date"
    base = spark.createDataFrame([("1", day(3)), ("1", day(3)), ("1", day(10)), ("1", day(32)), ("1", day(46)), ("2", day(0)), ("2", day(12))], schema)
    later = spark.createDataFrame([("1", day(17)), ("1", day(18)), ("1", day(60)), ("2", day(20)), ("3", day(17)), ("1", None)], schema)
    assert {tuple(r) for r in coverage.county_reporting_gaps(base, later).collect()} == {
        ("1", day(14), day(21), 2, 1), ("1", day(35), day(35), 1, 0)}


def test_withheld_counts_explain_small_gaps(spark):
    rows = [("United States", day(5), 50), ("Alabama", day(5), 40), ("Alaska", day(5), None), ("Puerto Rico", day(5), None),
            ("United States", day(12), 50), ("Alabama", day(12), 40), ("Alaska", day(12), None),
            ("United States", day(19), None), ("Alabama", day(19), 4), ("Alabama", day(26), 4), ("United States", day(33), 0)]
    deaths = spark.createDataFrame(rows, "state string, week_ending_date date, covid_19_deaths long")
    assert {tuple(r) for r in coverage.national_deaths_reconciliation(deaths).collect()} == {
        (day(5), 50, 40, 2, 0, 10, True), (day(12), 50, 40, 1, 1, 10, False), (day(19), None, 4, 0, 2, None, None),
        (day(26), None, 4, 0, 2, None, None), (day(33), 0, 0, 0, 3, 0, True)}


def test_poverty_and_cases_go_together(spark):
    weeks = [("A", 1.0), ("A", 3.0), ("B", 4.0), ("C", 6.0), ("Puerto Rico", 90.0), ("D", None)]
    vulnerability = spark.createDataFrame([(s, day(5), p) for s, p in weeks], "state string, week_ending_date date, poverty_pct double")
    rows = [("A", "1", 5.0, 10.0), ("A", "1", 5.0, 20.0), ("B", "2", 5.0, 20.0), ("C", "3", 5.0, 40.0), ("D", "4", None, 9.0),
            ("Puerto Rico", "5", 1.0, 1.0), (None, "6", 1.0, 1.0)]
    geographic = spark.createDataFrame([(s, f, day(5), p, c) for s, f, p, c in rows] + [("A", "1", day(400), 5.0, 1.0)],
                                       "state string, county_fips string, date_updated date, poverty_pct double, covid_cases_per_100k double")
    found = {(r.level, r.year): r[2:] for r in disparities.poverty_case_correlation(vulnerability, geographic).collect()}
    # States: poverty 2, 4, 6 against cases 15, 20, 40.
    assert found["state", 2022][0] == 3 and found["state", 2022][2] == pytest.approx(6.25)
    assert found["state", 2022][1] == pytest.approx(50 / (8 * 350) ** 0.5)
    assert found["county", 2022] == (3, None, None) and found["county", 2023] == (1, None, None)
    assert len(found) == 3


def test_groups_are_weighted_by_their_members(spark):
    county = spark.createDataFrame([("01001", day(0), 10.0), ("01001", day(7), 30.0), ("01003", day(0), 50.0), ("01003", day(0), None),
                                    ("99999", day(0), 1.0)], "county_fips string, date_updated date, covid_cases_per_100k double")
    census = spark.createDataFrame([("01", "001", "Alabama", 100, 50, None, 0, 10, -5), ("01", "003", "Alabama", 300, 50, None, 0, 30, 5)],
                                   "state_fips string, county string, state_name string, total_population long, white_population long, "
                                   "black_population long, hispanic_population long, elderly_population long, poverty_population long")
    found = {r.population_group: r[3:] for r in disparities.exposure_by_population_group(county, census).collect()}
    assert found == {"total": (400, 42.5, 1.0), "white": (100, 35.0, 35 / 42.5), "black": (0, None, None), "hispanic": (0, None, None),
                     "elderly": (40, 42.5, 1.0), "poverty": (5, 50.0, 50 / 42.5)}
