"""The models on the hand-worked data set: every expected value is worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from epimart.plans import quality, reports

from worked_example import models


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.fixture(scope="module")
def mo(spark):
    return models(spark)


def test_state_census_rolls_up_counties(mo):
    rows = by(mo.state_census.collect(), "state_name")
    al = rows[("Alabama",)]
    assert al["total_population"] == 4000
    assert al["avg_median_income"] == 60000
    assert al["avg_median_age"] == 35
    assert al["elderly_pct"] == 7.5
    assert al["poverty_pct"] == 11.25
    assert rows[("Alaska",)]["elderly_pct"] is None  # population 0


def test_county_rows_keep_all_but_missing_fips(mo):
    assert mo.stg_county_covid.count() == 5
    m5 = by(mo.int_county_with_demographics.collect(), "county_fips", "date_updated")
    assert m5[("01003", dt.date(2022, 2, 24))]["elderly_pct"] == 3.33
    # exact share 100/3000 = 3.333..% times 300 cases is 10, not 9.99
    assert m5[("01003", dt.date(2022, 2, 24))]["elderly_vulnerability_index"] == 10
    assert m5[("01999", dt.date(2022, 3, 3))]["total_population"] is None


def test_geographic_scores(mo):
    g = by(mo.mart_geographic_analysis.collect(), "county_fips", "date_updated")
    assert len(g) == 4  # the NULL case rate is not scored
    first = g[("01001", dt.date(2022, 2, 24))]
    assert (first["elderly_pct"], first["elderly_vulnerability_index"],
            first["community_level_score"], first["healthcare_stress_score"]) == (20, 20, 3, -50)
    second = g[("01003", dt.date(2022, 2, 24))]
    assert second["community_level_score"] == 1
    assert second["healthcare_stress_score"] == 0.0
    assert str(second["healthcare_stress_score"]) == "0.0"  # never -0.0
    third = g[("01001", dt.date(2022, 3, 3))]
    assert (third["community_level_score"], third["healthcare_stress_score"]) == (2, -10)
    alaska = g[("02013", dt.date(2022, 2, 24))]
    assert alaska["community_level_score"] is None  # 'low' is not 'Low'
    assert alaska["healthcare_stress_score"] == -1


def test_weekly_deaths_staging(mo):
    staged = by(mo.stg_covid_deaths.collect(), "state", "week_ending_date")
    # week label '9' beats '10' as text
    assert staged[("Alabama", dt.date(2022, 2, 26))]["covid_19_deaths"] == 40
    assert ("United States", dt.date(2022, 2, 26)) in staged
    assert len(staged) == 5
    assert "United States" not in {r["state"] for r in mo.int_deaths_by_state.collect()}


EXPECTED = {
    # state, week: covid pct, avg cases, county count, rolling, tier, excess
    ("Alabama", dt.date(2022, 2, 26)): (40.0, 200.0, 2, 100.0, "Severe Excess", 50.0),
    ("Alabama", dt.date(2022, 3, 5)): (None, 50.0, 2, 150.0, "High Excess", 20.0),
    ("Alaska", dt.date(2022, 2, 26)): (None, 20.0, 1, 20.0, "Within Expected", None),
    ("New York City", dt.date(2022, 2, 26)): (33.33, None, None, None, "Above Expected", 0.0),
}


def test_public_health_kpis(mo):
    rows = mo.mart_public_health_kpis.collect()
    assert len(rows) == 4
    got = by(rows, "state", "week_ending_date")
    for key, values in EXPECTED.items():
        r = got[key]
        assert (r["covid_pct_of_total_deaths"], r["avg_cases_per_100k"], r["county_count"],
                r["rolling_7day_avg_cases_per_100k"], r["excess_death_tier"],
                r["excess_death_pct"]) == values, key


VULNERABILITY = {
    # index, tier, impact, burden, state cases, state poverty, poverty tier
    ("Alabama", dt.date(2022, 2, 26)): (3.0, "High Risk", 16.88, 60.0, 150.0, 40 / 3,
                                        "Medium Poverty"),
    ("Alabama", dt.date(2022, 3, 5)): (None, "Low Risk", 13.5, 0.0, 150.0, 40 / 3,
                                       "Medium Poverty"),
    ("Alaska", dt.date(2022, 2, 26)): (None, "Low Risk", None, 0.0, 20.0, None, "Low Poverty"),
    ("New York City", dt.date(2022, 2, 26)): (None, "Low Risk", None, 33.33, None, None,
                                              "Low Poverty"),
}


def test_demographic_vulnerability(mo):
    got = by(mo.mart_demographic_vulnerability.collect(), "state", "week_ending_date")
    assert len(got) == 4
    for key, values in VULNERABILITY.items():
        r = got[key]
        actual = (r["elderly_vulnerability_index"], r["vulnerability_tier"],
                  r["socioeconomic_impact_score"], r["mortality_burden_index"],
                  r["state_avg_cases_per_100k"], r["state_avg_poverty_pct"], r["poverty_tier"])
        assert actual[:5] == values[:5], key
        assert (actual[5] is None and values[5] is None) or abs(actual[5] - values[5]) < 1e-12
        assert actual[6] == values[6]


def test_county_label_is_alphabetical_but_score_is_not(mo):
    summary = by(reports.county_year_summary(mo.mart_geographic_analysis).collect(),
                 "state", "county", "year")
    alder = summary[("Alabama", "Alder County", 2022)]
    assert alder["community_level"] == "Medium"
    assert alder["community_level_score"] == 3
    severity = by(reports.county_level_by_severity(mo.mart_geographic_analysis).collect(),
                  "state", "county", "year")
    assert severity[("Alabama", "Alder County", 2022)]["community_level"] == "High"


def test_top_states_and_map(mo):
    overview = reports.state_year_overview(mo.mart_public_health_kpis)
    top = reports.top_states_by_deaths(overview, year=2022).collect()
    assert [(r["rank"], r["state"], r["total_covid_deaths"]) for r in top] == [
        (1, "Alabama", 40), (2, "New York City", 10), (3, "Alaska", 0)]
    on_map = {r["state"]: r["state_code"] for r in reports.state_map_data(overview, 2022).collect()}
    assert on_map == {"Alabama": "AL", "Alaska": "AK"}


def test_check_outcomes(mo):
    checks = quality.not_null_checks({n: mo.model(n) for n in
                                      ("stg_county_covid", "stg_covid_deaths", "stg_census")})
    summary = {r["status"]: r["rules"] for r in quality.check_summary(checks).collect()}
    assert summary == {"pass": 7, "warn": 1, "error": 1}


def test_two_report_dates_in_a_week_multiply_rows(spark):
    mo = models(spark, extra_county_rows=[("01001", "Alabama", "2022-02-22", "70", "1", "1",
                                           "Low")])
    rows = [r for r in mo.mart_public_health_kpis.collect()
            if (r["state"], r["week_ending_date"]) == ("Alabama", dt.date(2022, 2, 26))]
    assert len(rows) == 4
    fanout = quality.week_fanout_check(mo.state_date_summary).collect()
    assert [(r["state"], r["report_dates"]) for r in fanout] == [("Alabama", 2)]
