"""Exact sums of measures; the values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from epimart.functions import metrics as M
from epimart.plans import models as m


def test_whole_millionths_round_half_away_from_zero(spark):
    values = [0.0, 38.69, -38.69, 1.005, 0.0000005, -0.0000005, 0.00000049, 1234567.654321, 4e12, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(M.whole_millionths("x").alias("m"), F.round(F.col("x") * 1000000).cast("bigint").alias("r")).collect()
    assert [r["m"] for r in got] == [r["r"] for r in got]
    assert [r["m"] for r in got][3:6] == [1005000, 1, -1]


def test_county_partials_hold_no_decimals(spark):
    """A decimal sum costs an object for every county row, which took most of the summary's time."""
    county = spark.createDataFrame(
        [("Ohio", "39001", 1.5, None, 2.0)], "state string, county_fips string, covid_cases_per_100k double, "
        "covid_hospital_admissions_per_100k double, covid_inpatient_bed_utilization double",
    ).withColumn("date_updated", F.lit("2022-02-24").cast("date"))
    partials = m.county_date_partials(county)
    for df in (partials, m.merge_county_date_partials(partials)):
        assert not [f.name for f in df.schema if isinstance(f.dataType, T.DecimalType)]
    assert tuple(m.state_date_summary_of(partials).first())[2:] == (1.5, None, 2.0, 1)
