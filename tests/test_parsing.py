"""Typing of feed text, census header mapping and validation, delivery quarantine.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epimart.functions.casts import lenient_long, strict_cast, strict_date
from epimart.functions.geography import postal_code, state_name
from epimart.functions import metrics as M
from epimart.plans import updates
from epimart.sources import feeds


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr.alias("y")).first()["y"]


def test_lenient_counts(spark):
    assert one(spark, lenient_long(F.col("x")), "12.5") == 13
    assert one(spark, lenient_long(F.col("x")), "-12.5") == -13
    assert one(spark, lenient_long(F.col("x")), "n/a") is None
    assert one(spark, lenient_long(F.col("x")), None) is None


def test_strict_cast_fails_the_job_on_bad_text(spark):
    assert one(spark, strict_cast("x", "bigint", "x"), "42") == 42
    assert one(spark, strict_cast("x", "bigint", "x"), None) is None
    with pytest.raises(Exception, match="cannot parse"):
        one(spark, strict_cast("x", "bigint", "x"), "12,480")


def test_strict_date_takes_the_date_part(spark):
    assert one(spark, strict_date("x", "d"), "2022-02-24T00:00:00.000") == dt.date(2022, 2, 24)
    with pytest.raises(Exception, match="cannot parse"):
        one(spark, strict_date("x", "d"), "2023-02-30T00:00:00.000")


def test_half_away_from_zero_rounding(spark):
    df = spark.createDataFrame([(1005, 1000), (1, 3), (2, 3), (1, 0), (None, 5)],
                               "a long, b long")
    got = [r["p"] for r in df.select(M.percent_of("a", "b", 2).alias("p")).collect()]
    assert got == [100.5, 33.33, 66.67, None, None]
    df = spark.createDataFrame([(0.125, 1.0)], "x double, y double")
    assert df.select(M.healthcare_stress("x", "y", negate=False)).first()[0] == 0.125
    assert df.select(M.mortality_burden(F.lit(0.5), F.lit(1.005))).first()[0] == 0.005


def test_tiers_treat_null_as_mildest(spark):
    df = spark.createDataFrame([(None,), (100.0,), (150.0,)], "p double")
    tiers = [r[0] for r in df.select(M.excess_death_tier("p")).collect()]
    assert tiers == ["Within Expected", "Above Expected", "Severe Excess"]
    assert one(spark, M.poverty_tier("x"), 15.0, "double") == "Medium Poverty"
    assert one(spark, M.poverty_tier("x"), None, "double") == "Low Poverty"
    assert one(spark, M.community_level_score("x"), " High") is None


def test_state_lookups(spark):
    assert one(spark, state_name("x"), "72") == "Puerto Rico"
    assert one(spark, state_name("x"), "66") is None
    assert one(spark, postal_code("x"), "District of Columbia") == "DC"
    assert one(spark, postal_code("x"), "New York City") is None


def census_rows(spark):
    header = list(feeds.CENSUS_HEADER)
    swapped = header[:1] + header[2:3] + header[1:2] + header[3:]  # two columns swapped
    values = ["Alder County, Alabama", "1000", "50000", "40", "1", "2", "3", "4", "5", "6", "01", "001"]
    swapped_values = values[:1] + values[2:3] + values[1:2] + values[3:]
    rows = [
        (1, dt.datetime(2025, 1, 2), 0, header),
        (1, dt.datetime(2025, 1, 2), 1, values),
        (2, dt.datetime(2025, 1, 2), 0, swapped),
        (2, dt.datetime(2025, 1, 2), 1, swapped_values),
        (3, dt.datetime(2025, 1, 2), 1, values),            # no header
        (4, dt.datetime(2025, 1, 2), 0, header[:-1]),       # header without 'county'
        (4, dt.datetime(2025, 1, 2), 1, values),            # one cell wider than its header
    ]
    return spark.createDataFrame(rows, feeds.CENSUS_ROWS_SCHEMA)


def test_census_cells_follow_each_response_header(spark):
    raw = feeds.census_raw(census_rows(spark)).collect()
    assert len(raw) == 3  # the response without a header is dropped
    full = [r for r in raw if r["COUNTY"] == "001"]
    assert len(full) == 2
    assert all(r["B01003_001E"] == "1000" and r["B19013_001E"] == "50000" for r in full)
    partial = [r for r in raw if r["COUNTY"] is None]
    assert len(partial) == 1


def test_census_validation(spark):
    got = {r["response_id"]: r for r in feeds.validate_census_responses(census_rows(spark)).collect()}
    assert got[1]["valid"] and got[2]["valid"]
    assert (got[3]["has_header"], got[3]["missing_columns"], got[3]["valid"]) == (False, 12, False)
    assert (got[4]["missing_columns"], got[4]["short_rows"], got[4]["valid"]) == (1, 1, False)


def delivery(batch, fips, date, pop="10", beds="1.5", adm="2", cases="3.25"):
    return (batch, dt.datetime(2025, 1, batch), f"r{batch}-{fips}-{date}", "Alder County", fips,
            "Alabama", pop, "1", "North", "100", beds, adm, cases, "Low", date)


def test_quarantine_reasons(spark):
    rows = [
        delivery(1, None, "2022-02-24T00:00:00.000"),
        delivery(1, "01001", "2023-02-30T00:00:00.000"),
        delivery(1, "01001", "2022-02-24T00:00:00.000", pop="12,480"),
        delivery(1, "01001", "2022-02-24T00:00:00.000", cases=" 3.5"),
        delivery(1, "01001", "2022-02-24T00:00:00.000", beds="4.2%"),
        delivery(1, "01001", "2022-02-24T00:00:00.000", cases=None),
    ]
    df = spark.createDataFrame(rows, feeds.COUNTY_UPDATES_SCHEMA)
    reasons = [r["reason"] for r in updates.quarantine_county_updates(df).orderBy("record_id").collect()]
    assert sorted(reasons) == ["bad_date", "bad_number", "bad_number", "bad_number", "missing_fips"]
    assert updates.valid_county_updates(df).count() == 1
