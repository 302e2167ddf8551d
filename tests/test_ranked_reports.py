"""Ranked reports on a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from epimart.plans import reports

D21, D22 = dt.date(2021, 5, 6), dt.date(2022, 5, 5)


def summary_of(spark, rows):
    """County summaries: (state, county, year, mean case rate)."""
    return spark.createDataFrame(
        [(*row, "Low", 1.0, 2.0, 1) for row in rows],
        "state string, county string, year bigint, avg_cases_per_100k double, community_level string, "
        "elderly_pct double, poverty_pct double, community_level_score bigint")


def test_county_summary_takes_each_figure_over_all_labels(spark):
    rows = [("Ohio", "Ash", D22, 10.0, "Low", 1, 20.0, None), ("Ohio", "Ash", D22, 20.0, "High", 3, None, None),
            ("Ohio", "Ash", D22, 40.0, None, None, 10.0, None), ("Ohio", "Ash", D22, None, "Medium", 2, 90.0, 90.0),
            (None, "Ash", D22, 1.0, None, None, None, 5.0), ("Ohio", "Ash", D21, 7.0, "Medium", 2, 1.0, 1.0)]
    geographic = spark.createDataFrame(
        rows, "state string, county string, date_updated date, covid_cases_per_100k double, "
              "covid_19_community_level string, community_level_score bigint, elderly_pct double, poverty_pct double")
    got = {(r["state"], r["year"]): tuple(r)[3:] for r in reports.county_year_summary(geographic).collect()}
    # The row without a case rate is left out; 'Low' is the greatest text, 3 the greatest score.
    assert got == {("Ohio", 2022): (70 / 3, "Low", 15.0, None, 3), (None, 2022): (1.0, None, None, 5.0, None),
                   ("Ohio", 2021): (7.0, "Medium", 1.0, 1.0, 2)}


def test_top_counties_of_the_first_state(spark):
    summary = summary_of(spark, [
        ("Iowa", "Cedar", 2022, 5.0), ("Iowa", "Birch", 2022, 5.0), ("Iowa", "Alder", 2022, None),
        ("Iowa", "Dogwood", 2022, 9.0), ("Iowa", "Elm", 2021, 99.0), ("Ohio", "Ash", 2022, 50.0), (None, "Fir", 2022, 70.0)])
    got = reports.top_counties_by_cases(summary, year=2022, k=3).collect()
    assert [(r["rank"], r["county"]) for r in got] == [(1, "Dogwood"), (2, "Birch"), (3, "Cedar")]
    every = reports.top_counties_by_cases(summary, year=2022, k=None).collect()
    assert sorted((r["rank"], r["county"]) for r in every) == [
        (1, "Dogwood"), (2, "Birch"), (3, "Cedar"), (4, "Alder")]
    each = reports.top_counties_each_state(summary, k=1).collect()
    assert {(r["state"], r["year"], r["rank"], r["county"]) for r in each} == {
        ("Iowa", 2022, 1, "Dogwood"), ("Iowa", 2021, 1, "Elm"), ("Ohio", 2022, 1, "Ash")}


def test_top_states_by_vulnerability_and_by_impact(spark):
    rows = [("Ohio", 2022, 1.0, 1.0, 8.0, 3.0, "Low Risk"), ("Iowa", 2022, 1.0, 1.0, 8.0, 4.0, "Low Risk"),
            ("Utah", 2022, 1.0, 1.0, None, 9.0, "Low Risk"), ("Texas", 2022, 1.0, 1.0, 2.0, None, "Low Risk"),
            ("Maine", 2021, 1.0, 1.0, 99.0, 99.0, "Low Risk")]
    summary = spark.createDataFrame(
        rows, "state string, year bigint, avg_elderly_pct double, avg_poverty_pct double, avg_vulnerability double, "
              "avg_socioeconomic_impact double, vulnerability_tier string")
    top = reports.top_vulnerable_states(summary, 2022, 3)
    assert [(r["rank"], r["state"]) for r in top.collect()] == [(1, "Iowa"), (2, "Ohio"), (3, "Texas")]
    again = reports.rerank_by_impact(top).collect()
    assert sorted((r["impact_rank"], r["state"]) for r in again) == [(1, "Iowa"), (2, "Ohio"), (3, "Texas")]
    each = reports.top_vulnerable_states_each_year(summary, 1).collect()
    assert {(r["year"], r["state"]) for r in each} == {(2022, "Iowa"), (2021, "Maine")}


def test_top_states_each_year_breaks_ties_by_name(spark):
    overview = spark.createDataFrame(
        [("Ohio", 2022, 5, 1.0, 1.0), ("Iowa", 2022, 5, 1.0, 1.0), ("Utah", 2022, 4, 1.0, 1.0), ("Utah", 2021, 1, 1.0, 1.0)],
        "state string, year bigint, total_covid_deaths bigint, avg_fatality_rate double, avg_excess_mortality double")
    got = reports.top_states_each_year(overview, 2).collect()
    assert {(r["year"], r["rank"], r["state"]) for r in got} == {(2022, 1, "Iowa"), (2022, 2, "Ohio"), (2021, 1, "Utah")}
