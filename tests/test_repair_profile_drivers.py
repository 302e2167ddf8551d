"""Recovered FIPS codes, table profiles, undercounted deaths and case-rate drivers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from epimart.plans import coverage, queries
from epimart.plans.drivers import RATE, TRAITS, case_rate_drivers, fit
from epimart.plans.profile import READ_AS, profile_table
from epimart.plans.repair import find_missing_fips, with_repairs
from epimart.sources import feeds

FEED = "record_id string, county string, county_fips string, state string, health_service_area_number string, " \
       "county_population string, date_updated string"


def test_codes_come_from_the_same_county(spark):
    rows = [("1", "Elm County", "01001", "A", "7", "10", "d1"), ("2", " Elm County ", "01001", "A", "7", "10", "d2"),
            ("3", "Elm County ", None, "A", "7", "10", "d3"), ("4", "Elm County", None, "A", "7", "10", "d1"),
            ("5", "elm county", None, "A", "7", "10", "d3"), ("6", "Elm County", None, "A", None, "10", "d3"),
            ("7", "Oak County", "01003", "A", "7", "10", "d1"), ("8", "Oak County", "01005", "A", "7", "10", "d1"),
            ("9", "Oak County", None, "A", "7", "10", "d3"), ("3", "Elm County ", None, "A", "7", "10", "d3")]
    feed = spark.createDataFrame(rows, FEED)
    found = find_missing_fips(feed)
    assert sorted((r.record_id, r.candidates, r.repaired_fips) for r in found.collect()) == [
        ("3", 1, "01001"), ("3", 1, "01001"), ("4", 1, None), ("5", 0, None), ("6", 0, None), ("9", 2, None)]
    repaired = with_repairs(feed, found)
    assert sorted(map(str, repaired.collect())) == sorted(
        str(r) for r in spark.createDataFrame([(*r[:2], "01001", *r[3:]) if r[0] == "3" else r for r in rows], FEED).collect())
    assert find_missing_fips(repaired).where("repaired_fips is not null").count() == 0
    assert find_missing_fips(feed.where("false")).count() == 0


def test_repaired_feed_holds_every_record(spark, small_dir):
    report = queries.repair_missing_fips(spark, small_dir)
    store, feed = queries.store_for(spark, small_dir), feeds.read_county_feed(spark, small_dir)
    table = store.read("silver", "county_feed_repaired")
    assert table.columns == feed.columns
    assert table.drop("county_fips").exceptAll(feed.drop("county_fips")).count() == 0 and table.count() == feed.count()
    assert report.count() == feed.where("county_fips is null").count()
    assert table.where("county_fips is null").count() == report.where("repaired_fips is null").count() < report.count()


def test_profile_counts_values_as_text(spark):
    rows = [("5", "x"), ("5", None), (" 6", "b"), ("n/a", "b"), ("n/a", "x"), (None, ""), ("2.6", None)]
    table = spark.createDataFrame(rows, "COVID_19_DEATHS string, YEAR string")
    found = {r.column_name: tuple(r)[2:] for r in profile_table(feeds.RAW_DEATHS, table).collect()}
    assert found == {"COVID_19_DEATHS": (7, 1, 4, "5", 2, 2), "YEAR": (7, 2, 3, "b", 2, None)}
    found = {r.column_name: tuple(r)[2:] for r in profile_table(feeds.RAW_DEATHS, table.where("false")).collect()}
    assert found == {"COVID_19_DEATHS": (0, 0, 0, None, 0, 0), "YEAR": (0, 0, 0, None, 0, None)}


def test_profile_covers_every_raw_column(spark, small_dir):
    rows = queries.profile_raw_tables(spark, small_dir).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows) == 42
    counts = {r.table_name: r.row_count for r in queries.raw_row_counts(spark, small_dir).collect()}
    assert all(r.row_count == counts[r.table_name] for r in rows)
    assert all(r.null_count + r.top_count <= r.row_count and r.distinct_count > 0 for r in rows)
    typed = {(table, c) for table, kinds in READ_AS.items() for names in kinds.values() for c in names}
    assert {(r.table_name, r.column_name) for r in rows if r.unreadable_count is not None} == typed


def test_monthly_counts_show_what_weeks_withhold(spark):
    weeks = [("A", 2021, 10), ("A", 2021, None), ("A", 2021, None), ("B", 2021, None), ("C", 2021, 5), ("D", 2021, 50)]
    staged = spark.createDataFrame([(s, dt.date(y, 5, 1), n) for s, y, n in weeks],
                                   "state string, week_ending_date date, covid_19_deaths long")
    months = [(s, "By Month", "2021", str(m), "2022-01-01", n) for s, n in (("A", "2"), ("B", "1"), ("C", "0"), ("D", "4"))
              for m in range(1, 13)]
    months = [r for r in months if r[0] != "C" or r[3] != "7"] + [
        ("C", "By Month", "2021", "7", "2022-01-01", None), ("A", "By Month", "2021", "1", "2022-02-01", "3"),
        ("A", "By Month", "2021", "1", "2021-02-01", "99"), ("A", "By Month", "2021", "2", "2022-01-01", "1"),
        ("A", "By Total", "2021", "1", "2023-01-01", "500"), ("A", "By Month", "2021", "13", "2023-01-01", "500")]
    raw = spark.createDataFrame(months, "STATE string, GROUP string, YEAR string, MONTH string, DATA_AS_OF string, COVID_19_DEATHS string")
    found = {r.state: tuple(r)[1:] for r in coverage.undercounted_deaths_by_state_year(staged, raw).collect()}
    assert found == {"A": (2021, 10, 2, 25, 15, True), "B": (2021, 0, 1, 12, 12, False),
                     "C": (2021, 5, 0, None, None, None), "D": (2021, 50, 0, 48, -2, False)}


COUNTY = "county_fips string, state string, date_updated date, covid_cases_per_100k double, total_population long, " \
         "median_household_income long, median_age double, black_population long, hispanic_population long, " \
         "elderly_pct double, poverty_pct double"


def test_drivers_equal_least_squares(spark):
    r = np.random.default_rng(2)
    rows, points = [], []
    for i in range(60):
        n, black, hispanic = (int(x) for x in (r.integers(1000, 9000), r.integers(1, 400), r.integers(1, 400)))
        income, age, elderly, poverty = int(r.integers(30000, 90000)), *(float(x) for x in r.uniform(5, 50, 3).round(2))
        rates = [float(x) for x in r.uniform(0, 300, 2).round(2)]
        rows += [(str(i), "A", dt.date(2021, 3, d), rate, n, income, age, black, hispanic, elderly, poverty)
                 for d, rate in enumerate(rates, 1)]
        points.append([1, poverty, elderly, age, income / 1000, 100 * black / n, 100 * hispanic / n, sum(rates) / 2])
    few = [(*row[:2], dt.date(2022, 1, 1), *row[3:]) for row in rows[:12:2]]  # six counties do not fix seven terms
    exact = [(*row[:2], dt.date(2023, 1, 1), *row[3:]) for row in rows[:14:2]]
    odd = [("x", "Puerto Rico", *rows[0][2:]), ("y", None, *rows[0][2:]), ("z", "A", dt.date(2021, 3, 1), None, *rows[0][4:]),
           ("p", "A", dt.date(2021, 3, 1), 5.0, 0, *rows[0][5:]), ("q", "A", dt.date(2021, 3, 1), 5.0, *rows[0][4:-1], None)]
    found = case_rate_drivers(spark.createDataFrame(rows + few + exact + odd, COUNTY)).collect()
    by_year = {y: {x.term: tuple(x)[2:] for x in found if x.year == y} for y in (2021, 2022, 2023)}
    x, y = np.array(points)[:, :-1], np.array(points)[:, -1]
    coefficients, rest, *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest[0] / (60 - 7))
    for term, c, e in zip(["intercept", *TRAITS], coefficients, errors):
        assert by_year[2021][term] == (60, pytest.approx(c, rel=1e-6), pytest.approx(e, rel=1e-6))
    assert set(by_year[2022].values()) == {(6, None, None)} and len(by_year[2022]) == 7
    assert all(n == 7 and c is not None and e is None for n, c, e in by_year[2023].values())
    assert len(found) == 21 and RATE not in by_year[2021]


def test_traits_that_move_together_have_no_unique_fit():
    x = np.random.default_rng(1).uniform(0, 9, (50, 3))
    alike = np.column_stack([x[:, 0], 2 * x[:, 0] + 1, x[:, 2]])
    assert fit(50, alike.mean(0), np.cov(alike.T, bias=True)) is None
    x[:, 1] = 4
    assert fit(50, x.mean(0), np.cov(x.T, bias=True)) is None
