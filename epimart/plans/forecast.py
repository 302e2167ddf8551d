"""Two-week forecast of hospital admissions per county, with a year of past forecasts.

County series are noisy, while their mean over the nation is smooth.  A forecast is the
county's usual level against the nation, measured over the last weeks, times where the
nation is heading.  It rests on reports up to the week of its baseline alone: every window
looks back, so a later report never changes an earlier forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions import metrics as M

AHEAD = 2           # weeks
LEVEL_WEEKS = 12    # of a county's level
JUDGED_WEEKS = 52   # of past forecasts
MOST_GROWTH = 2.0   # of the nation over two weeks, up or down


def county_weeks(stg_county: DataFrame, measure: str) -> DataFrame:
    """(county_fips, week, value): the mean of the measure per county and week (numbered from 1970), where it has one."""
    week = F.floor(F.datediff(M.week_start("date_updated"), F.lit("1970-01-05").cast("date")) / 7)
    return stg_county.where(F.col(measure).isNotNull() & F.col("date_updated").isNotNull()).groupBy(
        "county_fips", week.alias("week")).agg(M.exact_mean(measure).alias("value"))


def forecast_county_admissions(stg_county: DataFrame) -> DataFrame:
    """Per county and week: the value two weeks before, the forecast, and what was reported.

    Weeks run from a year before the last reported one to two weeks after it, for counties that
    have a value two weeks before.
    """
    weeks = county_weeks(stg_county, "covid_hospital_admissions_per_100k")
    nation = weeks.groupBy("week").agg(F.avg("value").alias("nation"))
    # A row for each week: one small partition.  Ranges leave out weeks without any report.
    before = F.last("nation").over(Window.orderBy("week").rangeBetween(-2 * AHEAD, -AHEAD))
    growth = F.coalesce(F.try_divide("nation", before), F.lit(1.0))
    nation = nation.select("week", "nation", F.greatest(F.lit(1 / MOST_GROWTH), F.least(F.lit(MOST_GROWTH), growth)).alias("growth"),
                           F.max("week").over(Window.partitionBy()).alias("latest"))
    recent = Window.partitionBy("county_fips").orderBy("week").rangeBetween(-(LEVEL_WEEKS - 1), 0)
    ahead = Window.partitionBy("county_fips").orderBy("week").rangeBetween(AHEAD, AHEAD)
    level = F.coalesce(F.try_divide(F.sum("value").over(recent), F.sum("nation").over(recent)), F.lit(1.0))
    series = weeks.join(nation, "week").select(
        "county_fips", (F.col("week") + AHEAD).alias("week"), "latest", F.col("value").alias("baseline"),
        F.greatest(F.lit(0.0), level * F.col("nation") * F.col("growth")).alias("predicted"),
        F.first("value").over(ahead).alias("actual"))
    return series.where(F.col("week") > F.col("latest") - JUDGED_WEEKS).select(
        "county_fips", F.date_add(F.lit("1970-01-05").cast("date"), (F.col("week") * 7).cast("int")).alias("week_start"),
        "baseline", "predicted", "actual")
