"""A small hand-worked data set (invented values) covering the edge cases of the models.

Three census counties (one with population 0), six county rows (one without a
FIPS code, one without a census match, one with a NULL case rate, one with a
lower-case level) and seven weekly-death records (a week relabelled copy, a
withheld count, a zero total, a place without demographics, the national total
and a monthly row).
"""

from __future__ import annotations

from epimart.plans.build import Models
from epimart.sources.feeds import (CENSUS_HEADER, COUNTY_TEXT_COLUMNS, DEATH_RECORD_KEYS,
                                   upper_case_names)


def census_raw(spark):
    rows = [
        # NAME, pop, income, age, white, black, asian, hispanic, poverty, elderly, state, county
        ("Alder County, Alabama", "1000", "50000", "40", "700", "200", "50", "50", "150", "200",
         "01", "001"),
        ("Birch County, Alabama", "3000", "70000", "30", "2000", "600", "100", "300", "300", "100",
         "01", "003"),
        ("Cedar Borough, Alaska", "0", None, None, "0", "0", "0", "0", "0", "0", "02", "013"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c.upper()} string" for c in CENSUS_HEADER))


def county_raw(spark, extra_rows=()):
    def row(fips, state, date, cases, admissions, beds, level, county="Alder County"):
        values = dict(record_id=f"r-{fips}-{date}", county=county, county_fips=fips, state=state,
                      county_population="1000", health_service_area_number="1",
                      health_service_area="North", health_service_area_population="5000",
                      covid_inpatient_bed_utilization=beds,
                      covid_hospital_admissions_per_100k=admissions,
                      covid_cases_per_100k=cases, covid_19_community_level=level,
                      date_updated=f"{date}T00:00:00.000")
        return tuple(values[c] for c in COUNTY_TEXT_COLUMNS)

    rows = [
        row("01001", "Alabama", "2022-02-24", "100", "10", "5", "High"),
        row("01003", "Alabama", "2022-02-24", "300", None, "2", "Low", county="Birch County"),
        row("01001", "Alabama", "2022-03-03", "50", "4", "2.5", "Medium"),
        row("01999", "Alabama", "2022-03-03", None, "2", "1.5", None, county="Dune County"),
        row("02013", "Alaska", "2022-02-24", "20", "1", "1", "low", county="Cedar Borough"),
        row(None, "Alabama", "2022-02-24", "999", "1", "1", "Low", county="Nowhere County"),
    ] + [row(*r) for r in extra_rows]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COUNTY_TEXT_COLUMNS))
    return upper_case_names(df)


def deaths_raw(spark):
    def rec(state, group, date, week, covid, total, pct):
        values = dict(data_as_of="2025-01-01T00:00:00.000", group=group, year="2022",
                      mmwr_week=week, state=state, covid_19_deaths=covid, total_deaths=total,
                      percent_of_expected_deaths=pct,
                      week_ending_date=None if date is None else f"{date}T00:00:00.000")
        return tuple(values.get(k) for k in DEATH_RECORD_KEYS)

    rows = [
        rec("Alabama", "By Week", "2022-02-26", "9", "40", "100", "150"),        # a
        rec("Alabama", "By Week", "2022-02-26", "10", "99", "100", "150"),       # b
        rec("Alabama", "By Week", "2022-03-05", "9", None, "200", "120"),        # c
        rec("Alaska", "By Week", "2022-02-26", "8", "0", "0", "n/a"),            # d
        rec("New York City", "By Week", "2022-02-26", "8", "10", "30", "100"),   # e
        rec("United States", "By Week", "2022-02-26", "8", "50", "130", "110"),  # f
        rec("Alabama", "By Month", None, None, "70", "400", "130"),              # g
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{k} string" for k in DEATH_RECORD_KEYS))
    return upper_case_names(df)


def models(spark, extra_county_rows=()):
    return Models(county_raw(spark, extra_county_rows), deaths_raw(spark), census_raw(spark))
