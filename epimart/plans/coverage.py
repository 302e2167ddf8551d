"""What the feeds leave out: weeks without a county report, and withheld death counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.functions.casts import lenient_long

NATION = "United States"
MOST_WITHHELD = 9  # a withheld count is 1 to 9


def county_reporting_gaps(stg_county: DataFrame, typed_updates: DataFrame) -> DataFrame:
    """Runs of weeks without a report between a county's first and last, and how many weeks were delivered later.

    A gap lies between two successive reported weeks, so no row is made for a missing week.
    """
    def weeks(df: DataFrame) -> DataFrame:
        return df.where(F.col("date_updated").isNotNull()).select(
            "county_fips", M.week_start("date_updated").alias("week")).distinct()

    following = F.lead("week").over(Window.partitionBy("county_fips").orderBy("week"))
    gaps = weeks(stg_county).withColumn("following", following).where(F.datediff("following", "week") > 7).select(
        "county_fips", F.date_add("week", 7).alias("gap_start"), F.date_sub("following", 7).alias("gap_end"))
    delivered = weeks(typed_updates).withColumnRenamed("county_fips", "_fips")
    filled = gaps.join(delivered, (F.col("county_fips") == F.col("_fips")) & F.col("week").between(
        F.col("gap_start"), F.col("gap_end")), "left")
    return filled.groupBy("county_fips", "gap_start", "gap_end").agg(F.count("week").alias("weeks_delivered")).select(
        "county_fips", "gap_start", "gap_end",
        (F.datediff("gap_end", "gap_start") / 7 + 1).cast("bigint").alias("weeks_missing"), "weeks_delivered")


def national_deaths_reconciliation(stg_deaths: DataFrame) -> DataFrame:
    """Per week: the national COVID deaths against the sum over all places, and whether withheld counts explain the gap."""
    nation, deaths = F.col("state") == NATION, F.col("covid_19_deaths")
    places = stg_deaths.where(~nation).select(F.count_distinct("state")).scalar()
    weeks = stg_deaths.groupBy("week_ending_date").agg(
        F.max(F.when(nation, deaths)).alias("national_deaths"),
        F.coalesce(F.sum(F.when(~nation, deaths)), F.lit(0)).alias("places_deaths"),
        F.count_if(~nation & deaths.isNull()).alias("withheld_places"),
        F.count_if(~nation).alias("places"))
    gap = F.col("national_deaths") - F.col("places_deaths")
    return weeks.select("week_ending_date", "national_deaths", "places_deaths", "withheld_places",
                        (places - F.col("places")).alias("missing_places"), gap.alias("gap"),
                        gap.between(F.col("withheld_places"), MOST_WITHHELD * F.col("withheld_places")).alias("explained"))


def undercounted_deaths_by_state_year(stg_deaths: DataFrame, deaths_raw: DataFrame) -> DataFrame:
    """Per state and year: weekly COVID deaths against the feed's monthly counts, which withhold far less.

    A month may come in several copies; the latest as-of date counts, then the greater count.  A year
    of which a month has no count is not compared.
    """
    weekly = stg_deaths.groupBy("state", M.calendar_year("week_ending_date").alias("year")).agg(
        F.coalesce(F.sum("covid_19_deaths"), F.lit(0)).alias("weekly_deaths"),
        F.count_if(F.col("covid_19_deaths").isNull()).alias("withheld_weeks"))
    months = deaths_raw.where(F.col("GROUP") == "By Month").select(
        F.col("STATE").alias("state"), F.col("YEAR").try_cast("bigint").alias("year"),
        F.col("MONTH").try_cast("bigint").alias("month"),
        F.struct("DATA_AS_OF", lenient_long("COVID_19_DEATHS").alias("deaths")).alias("copy"))
    monthly = months.where(F.col("month").between(1, 12)).groupBy("state", "year", "month").agg(
        F.max("copy")["deaths"].alias("deaths")).groupBy("state", "year").agg(
        F.when(F.count("deaths") == 12, F.sum("deaths")).alias("monthly_deaths"))
    undercount = F.col("monthly_deaths") - F.col("weekly_deaths")
    return weekly.join(monthly, ["state", "year"], "left").select(
        "state", "year", "weekly_deaths", "withheld_weeks", "monthly_deaths", undercount.alias("undercount"),
        undercount.between(F.col("withheld_weeks"), MOST_WITHHELD * F.col("withheld_weeks")).alias("explained"))
