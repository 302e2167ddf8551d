"""The command line, and approximate distinct counts against exact ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epimart.__main__ import main
from epimart.plans import quality
from epimart.plans.build import Models


def test_job_from_the_command_line(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["job", "top_states_by_deaths", small_dir, "--output", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def close_enough(approx, exact):
    pairs = list(zip(approx, exact))
    within = sum(1 for a, e in pairs if abs(a - e) <= 0.05 * e)
    return within >= 0.95 * len(pairs)


def test_approximate_distinct_counts(spark, data_root):
    mo = Models.from_landing(spark, os.path.join(data_root, "sf0.01"))
    county = mo.int_county_with_demographics
    approx = quality.approx_state_date_summary(county).alias("a")
    exact = mo.state_date_summary.alias("e")
    joined = approx.join(exact, [approx["state"].eqNullSafe(exact["state"]),
                                 approx["date_updated"] == exact["date_updated"]]).collect()
    assert len(joined) == mo.state_date_summary.count()
    assert all(r["county_count_approx"] >= 0 for r in joined)
    assert close_enough([r["county_count_approx"] for r in joined], [r["county_count"] for r in joined])
    by_year = quality.approx_counties_reporting_by_year(mo.stg_county_covid).collect()
    exact_year = {(r["state"], r["year"]): r["n"] for r in mo.stg_county_covid.groupBy(
        "state", F.year("date_updated").cast("bigint").alias("year")).agg(
        F.count_distinct("county_fips").alias("n")).collect()}
    assert close_enough([r["counties_approx"] for r in by_year],
                        [exact_year[(r["state"], r["year"])] for r in by_year])
