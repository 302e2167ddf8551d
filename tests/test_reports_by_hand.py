"""Vulnerability, poverty, selector and quality reports on rows worked out by hand (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from epimart.plans import quality, reports
from epimart.operators.dedup import repeated_keys

DAY, NEXT_YEAR = dt.date(2022, 3, 5), dt.date(2023, 1, 7)


@pytest.fixture(scope="module")
def vulnerability(spark):
    rows = [("Alabama", DAY, 10.0, 12.0, 1.0, 3.0, "Low Risk"), ("Alabama", DAY, 20.0, None, 2.0, None, "High Risk"),
            ("Alabama", NEXT_YEAR, 30.0, 14.0, 5.0, 1.0, "Medium Risk"), ("Alaska", DAY, None, None, None, None, "Low Risk"),
            ("Puerto Rico", DAY, 15.0, 40.0, 1.5, 9.0, "Medium Risk"), (None, DAY, 1.0, 1.0, 1.0, 1.0, "Low Risk")]
    return spark.createDataFrame(rows, "state string, week_ending_date date, elderly_pct double, poverty_pct double, "
                                       "elderly_vulnerability_index double, socioeconomic_impact_score double, vulnerability_tier string")


def test_vulnerability_is_averaged_per_state_and_year(vulnerability):
    summary = reports.state_year_vulnerability(vulnerability)
    found = {(r.state, r.year): tuple(r)[2:] for r in summary.collect()}
    assert found == {  # the greatest label, not the gravest; values that are missing do not count
        ("Alabama", 2022): (15.0, 12.0, 1.5, 3.0, "Low Risk"), ("Alabama", 2023): (30.0, 14.0, 5.0, 1.0, "Medium Risk"),
        ("Alaska", 2022): (None, None, None, None, "Low Risk"), ("Puerto Rico", 2022): (15.0, 40.0, 1.5, 9.0, "Medium Risk")}
    ordered = [(r.state, r.year) for r in reports.order_vulnerability(summary).collect()]
    assert ordered == [("Alabama", 2023), ("Alabama", 2022), ("Puerto Rico", 2022), ("Alaska", 2022)]  # a tie by name, then none


@pytest.fixture(scope="module")
def points(spark):
    rows = [("Puerto Rico", 99.0, 99.0), ("A", 1.0, 50.0), ("B", 2.0, 50.0), ("C", 3.0, 40.0), ("D", 3.0, 10.0), ("E", None, 90.0), ("F", 9.0, None)]
    return spark.createDataFrame(rows, "state string, avg_poverty_pct double, avg_cases_per_100k double")


def test_scatter_plot_leaves_out_puerto_rico_and_missing_means(points):
    assert {r.state for r in reports.scatter_points(points).collect()} == set("ABCD")


def test_outliers_are_on_either_list(points):
    lists = reports.top_states_by_cases_and_poverty(points, k=1)
    assert {tuple(r) for r in lists.collect()} == {("cases", 1, "A", 50.0), ("poverty", 1, "C", 3.0)}  # ties by name
    two = reports.top_states_by_cases_and_poverty(points, k=2)
    assert {tuple(r) for r in two.collect()} == {("cases", 1, "A", 50.0), ("cases", 2, "B", 50.0), ("poverty", 1, "C", 3.0), ("poverty", 2, "D", 3.0)}
    both = reports.top_states_by_cases_and_poverty(points, k=3)  # B and C are on both lists
    assert sorted(r.state for r in reports.outlier_states(both).collect()) == ["A", "B", "C", "D"]
    labelled = {r.state: r.label for r in reports.label_outliers(points, reports.outlier_states(lists)).collect()}
    assert labelled == {"A": "A", "B": "", "C": "C", "D": ""}


def test_poverty_points_need_both_sides(spark, vulnerability):
    rows = [("Alabama", DAY, 10.0), ("Alabama", DAY, 30.0), ("Alabama", NEXT_YEAR, 500.0), ("Guam", DAY, 5.0), (None, DAY, 5.0), ("Puerto Rico", DAY, 7.0)]
    geographic = spark.createDataFrame(rows, "state string, date_updated date, covid_cases_per_100k double")
    assert {tuple(r) for r in reports.poverty_vs_cases(vulnerability, geographic, 2022).collect()} == {
        ("Alabama", 12.0, 20.0), ("Puerto Rico", 40.0, 7.0)}


def test_selectors_offer_each_year_once(spark):
    years = lambda *values: spark.createDataFrame([(v,) for v in values], "year long")
    found = reports.report_years(years(2021, 2020, 2021), years(2022, None), years(2020)).collect()
    assert [tuple(r) for r in found] == [("geographic", 2022), ("overview", 2020), ("overview", 2021), ("vulnerability", 2020)]


def test_counts_of_tables_and_withheld_deaths(spark):
    deaths = spark.createDataFrame([(1,), (None,), (0,), (None,)], "covid_19_deaths long")
    assert tuple(quality.suppressed_counts(deaths).first()) == (2, 4)
    assert tuple(quality.suppressed_counts(deaths.where("false")).first()) == (0, 0)
    counts = quality.row_counts({"a": deaths, "b": deaths.where("false")}, "table_name", "row_count")
    assert {tuple(r) for r in counts.collect()} == {("a", 4), ("b", 0)}


def test_repeated_keys_count_rows_and_distinct_rows(spark):
    rows = [("1", DAY, 5.0), ("1", DAY, 5.0), ("1", DAY, None), ("2", DAY, 1.0), ("2", NEXT_YEAR, 1.0), (None, DAY, 1.0), (None, DAY, 1.0)]
    table = spark.createDataFrame(rows, "county_fips string, date_updated date, cases double")
    found = {tuple(r) for r in repeated_keys(table, ["county_fips", "date_updated"]).select("county_fips", "date_updated", "rows", "distinct_rows").collect()}
    assert found == {("1", DAY, 3, 2), (None, DAY, 2, 1)}


def test_weekly_mart_reads_the_county_rows_twice(spark, small_dir):
    from epimart.plans.build import Models
    mart = Models.from_landing(spark, small_dir).mart_public_health_kpis
    mart.collect()
    plan = mart._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("county_feed.parquet") == 2
