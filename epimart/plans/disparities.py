"""Who lived with higher case rates: poverty against case rates, and exposure of population groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.functions.geography import county_key
from epimart.plans.reports import EXCLUDED_FROM_POVERTY_REPORT

#: Population groups and their census counts.  They overlap.
POPULATION_GROUPS = {"total": "total_population", "white": "white_population", "black": "black_population",
                     "hispanic": "hispanic_population", "elderly": "elderly_population", "poverty": "poverty_population"}


def _varies(c: str) -> Column:
    return F.min(c) < F.max(c)


def poverty_case_correlation(vulnerability: DataFrame, geographic: DataFrame) -> DataFrame:
    """Per level (state, county) and year: correlation of poverty share and case rate, and the slope of the line.

    Both are built from moments that merge, in one pass over the points.  Where a side does not vary
    there is no correlation, and without a varying poverty share no slope.
    """
    poverty, cases = M.exact_mean("poverty_pct").alias("poverty"), M.exact_mean("covid_cases_per_100k").alias("cases")
    dated = geographic.withColumn("year", M.calendar_year("date_updated"))
    states = vulnerability.groupBy("state", M.calendar_year("week_ending_date").alias("year")).agg(poverty).join(
        dated.groupBy("state", "year").agg(cases), ["state", "year"]).where(F.col("state") != EXCLUDED_FROM_POVERTY_REPORT)
    counties = dated.where(F.col("state") != EXCLUDED_FROM_POVERTY_REPORT).groupBy("county_fips", "year").agg(poverty, cases)
    points = states.select(F.lit("state").alias("level"), "year", "poverty", "cases").unionByName(
        counties.select(F.lit("county").alias("level"), "year", "poverty", "cases")).where(
        F.col("poverty").isNotNull() & F.col("cases").isNotNull() & F.col("year").isNotNull())
    together = F.covar_pop("poverty", "cases")
    return points.groupBy("level", "year").agg(
        F.count(F.lit(1)).alias("points"),
        F.when(_varies("poverty") & _varies("cases"), F.try_divide(
            together, F.stddev_pop("poverty") * F.stddev_pop("cases"))).alias("correlation"),
        F.when(_varies("poverty"), F.try_divide(together, F.var_pop("poverty"))).alias("slope"))


def exposure_by_population_group(stg_county: DataFrame, stg_census: DataFrame) -> DataFrame:
    """Per state, year and population group: the case rate that the group lived with, against that of all people.

    A group's rate is the mean of the county rates weighted by its members there.  All six come
    from one aggregation, of a row per county and year.
    """
    rates = stg_county.where(F.col("covid_cases_per_100k").isNotNull()).groupBy(
        "county_fips", M.calendar_year("date_updated").alias("year")).agg(M.exact_mean("covid_cases_per_100k").alias("rate"))
    people = stg_census.select(county_key("state_fips", "county").alias("county_fips"), F.col("state_name").alias("state"), *[
        F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).alias(group) for group, c in POPULATION_GROUPS.items()])
    sums = rates.join(people, "county_fips").groupBy("state", "year").agg(*[
        F.struct(F.lit(group).alias("population_group"), F.sum(group).alias("population"),
                 F.try_divide(F.sum(F.col("rate") * F.col(group)), F.sum(group)).alias("avg_cases_per_100k")).alias(group)
        for group in POPULATION_GROUPS])
    total = F.col("total.avg_cases_per_100k").alias("_total")
    return sums.select("state", "year", total, F.explode(F.array(*POPULATION_GROUPS)).alias("g")).select(
        "state", "year", "g.*", F.try_divide("g.avg_cases_per_100k", "_total").alias("ratio_to_total"))
