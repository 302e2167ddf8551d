"""Trend queries on small series made up for the tests."""

from __future__ import annotations

import datetime as dt

from epimart.plans import trends

D1, D2, D3 = dt.date(2022, 1, 6), dt.date(2022, 1, 13), dt.date(2022, 1, 20)


def test_level_transitions(spark):
    rows = [
        ("Alabama", "01001", D1, 1), ("Alabama", "01001", D2, 3), ("Alabama", "01001", D3, 3),
        ("Alabama", "01003", D1, 2), ("Alabama", "01003", D2, None), ("Alabama", "01003", D3, 1),
        ("Alabama", "01003", D3, 2),  # reported twice: the greater score counts
    ]
    geo = spark.createDataFrame(rows, "state string, county_fips string, date_updated date, "
                                      "community_level_score bigint")
    got = {r["date_updated"]: (r["counties_up"], r["counties_down"], r["counties_same"],
                               r["counties_first"])
           for r in trends.county_level_transitions(geo).collect()}
    # D2: 01001 rose; 01003 has no score that day and is skipped
    # D3: 01001 stayed; 01003 is compared with D1 (2 -> 2)
    assert got == {D1: (0, 0, 0, 2), D2: (1, 0, 0, 0), D3: (0, 0, 2, 0)}


def test_week_trend_and_excess_deaths(spark):
    rows = [("Alabama", D1, 10, 1.25, 100, 80.0), ("Alabama", D2, 15, 2.5, 110, 110.0),
            ("Alabama", D3, None, None, 90, None)]
    deaths = spark.createDataFrame(rows, "state string, week_ending_date date, "
                                         "covid_19_deaths bigint, covid_pct_of_total_deaths double, "
                                         "total_deaths bigint, percent_of_expected_deaths double")
    trend = {r["week_ending_date"]: r for r in trends.state_week_trend(deaths).collect()}
    assert trend[D1]["covid_19_deaths_change"] is None
    assert (trend[D2]["covid_19_deaths_change"], trend[D2]["covid_pct_change"]) == (5, 1.25)
    assert trend[D3]["previous_covid_19_deaths"] == 15 and trend[D3]["covid_pct_change"] is None
    excess = trends.excess_deaths_by_state_year(deaths).collect()
    # 100 / 0.8 = 125 expected, 110 / 1.1 = 100 expected; the week without a percentage is left out
    assert [(r["weeks"], r["total_deaths"], r["expected_deaths"], r["excess_deaths"])
            for r in excess] == [(2, 210, 225, -15)]


def test_hospital_pressure_and_level_mix(spark):
    rows = [("Alabama", D1, "01001", 25.0, "High"), ("Alabama", D1, "01003", 25.0, "Low"),
            ("Alabama", D1, "01005", 5.0, "low"), ("Alabama", D1, "01005", 30.0, "Medium"),
            ("Alabama", D1, "01007", None, None)]
    county = spark.createDataFrame(rows, "state string, date_updated date, county_fips string, "
                                         "covid_hospital_admissions_per_100k double, "
                                         "covid_19_community_level string")
    pressure = trends.hospital_pressure_by_state_date(county).first()
    assert (pressure["counties_reporting"], pressure["counties_high"], pressure["high_share_pct"],
            pressure["max_admissions_per_100k"], pressure["county_fips_of_max"]) == \
        (3, 3, 100.0, 30.0, "01005")
    mix = trends.state_level_mix(county).first()
    assert (mix["counties_low"], mix["counties_medium"], mix["counties_high"],
            mix["counties_unknown"]) == (1, 1, 1, 1)


def test_county_case_trend(spark):
    rows = [("Alabama", "01001", D1, 10.0), ("Alabama", "01001", D2, None),
            ("Alabama", "01001", D3, 12.5), ("Alabama", "01001", D3, 13.5)]
    county = spark.createDataFrame(rows, "state string, county_fips string, date_updated date, "
                                         "covid_cases_per_100k double")
    got = {r["date_updated"]: (r["case_rate"], r["previous_case_rate"], r["case_rate_change"])
           for r in trends.county_case_trend(county).collect()}
    assert got == {D1: (10.0, None, None), D3: (13.0, 10.0, 3.0)}


def test_admissions_lead_deaths(spark):
    thursday, friday = dt.date(2022, 1, 6), dt.date(2022, 1, 7)
    county = spark.createDataFrame(
        [("Alabama", thursday, 10.0), ("Alabama", friday, 20.0), ("Alabama", friday, 20.0), ("Alabama", friday, None),
         ("Alabama", D3, None), (None, D1, 5.0), ("Alabama", None, 5.0)],
        "state string, date_updated date, covid_hospital_admissions_per_100k double")
    deaths = spark.createDataFrame(
        [("Alabama", dt.date(2022, 1, 8), 99), ("Alabama", dt.date(2022, 1, 15), 7),
         ("Alabama", dt.date(2022, 1, 22), None), ("Alabama", dt.date(2022, 2, 5), 3), ("Ohio", dt.date(2022, 1, 15), 50)],
        "state string, week_ending_date date, covid_19_deaths bigint")
    got = {r["week_start"]: tuple(r)[2:] for r in trends.admissions_lead_deaths(county, deaths).collect()}
    # The week of 17 January has no death record a week later; two weeks later there is one.
    assert got == {dt.date(2022, 1, 3): (50 / 3, 7, None), dt.date(2022, 1, 17): (None, None, 3)}
