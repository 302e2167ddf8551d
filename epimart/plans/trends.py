"""Week-to-week trends of the weekly series.

* ``county_level_transitions``: per state and report date, how many counties
  moved up or down a community level since their own previous report.
* ``state_week_trend``: per state and week, COVID deaths and death share next to
  the previous week's, with the change.
* ``excess_deaths_by_state_year``: per state and year, reported deaths against
  the deaths expected from the percent of expected deaths, as counts.
* ``hospital_pressure_by_state_date``: per state and report date, how many
  counties report new COVID admissions at or above the high threshold.
* ``state_level_mix``: per state and report date, the number of counties at
  each community level.
* ``county_case_trend``: per county and report date, the case rate next to the
  county's previous reported rate, and the change.
* ``county_high_level_spells``: each county's stretches at the High level.

Every window here is partitioned by one county or one state and ordered by
date, over at most one row per report date, so its size is bounded by the
length of the series, not by the number of rows of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions import metrics as M


def county_level_transitions(geographic: DataFrame) -> DataFrame:
    """Per (state, date_updated): counties whose level score rose, fell, stayed, or that
    report a score for the first time.

    A county's score on a date is the greatest score among its rows of that
    date; dates without a score are skipped, so the previous report is the
    county's latest earlier date with a score.  The county's state on a date is
    the greatest state name among its rows.
    """
    per_report = (geographic.where(F.col("community_level_score").isNotNull())
                  .groupBy("county_fips", "date_updated")
                  .agg(F.max("state").alias("state"),
                       F.max("community_level_score").alias("score")))
    previous = F.lag("score").over(Window.partitionBy("county_fips").orderBy("date_updated"))
    steps = per_report.withColumn("previous", previous)
    return steps.groupBy("state", "date_updated").agg(
        F.count_if(F.col("score") > F.col("previous")).cast("bigint").alias("counties_up"),
        F.count_if(F.col("score") < F.col("previous")).cast("bigint").alias("counties_down"),
        F.count_if(F.col("score") == F.col("previous")).cast("bigint").alias("counties_same"),
        F.count_if(F.col("previous").isNull()).cast("bigint").alias("counties_first"),
    )


def state_week_trend(deaths: DataFrame) -> DataFrame:
    """Per state and week: COVID deaths and share, the previous week's, and the change.

    The previous week ended exactly seven days earlier; its values are NULL when the
    weekly deaths lack it, and changes are NULL when either value is NULL.
    """
    w = Window.partitionBy("state").orderBy("week_ending_date")
    follows = F.datediff("week_ending_date", F.lag("week_ending_date").over(w)) == 7
    prev_deaths = F.when(follows, F.lag("covid_19_deaths").over(w))
    prev_share = F.when(follows, F.lag("covid_pct_of_total_deaths").over(w))
    share_change = (F.col("covid_pct_of_total_deaths").cast(M.SHARE)
                    - F.col("previous_covid_pct").cast(M.SHARE)).cast("double")
    return (deaths.where(F.col("week_ending_date").isNotNull())
            .select("state", "week_ending_date", "covid_19_deaths", "covid_pct_of_total_deaths",
                    prev_deaths.alias("previous_covid_19_deaths"),
                    prev_share.alias("previous_covid_pct"))
            .withColumns({
                "covid_19_deaths_change": F.col("covid_19_deaths")
                - F.col("previous_covid_19_deaths"),
                "covid_pct_change": share_change,
            }))


def excess_deaths_by_state_year(deaths: DataFrame) -> DataFrame:
    """Per state and calendar year: deaths, expected deaths and excess deaths as counts.

    Over the weeks with both a total and a positive percent of expected deaths,
    a week's expected deaths are ``total * 100 / percent``, rounded half away
    from zero to whole deaths (exactly, on integers); the year sums them, and
    excess deaths are the difference.  ``weeks`` counts the weeks used.
    """
    usable = deaths.where(F.col("total_deaths").isNotNull()
                          & (F.col("percent_of_expected_deaths") > 0)
                          & F.col("week_ending_date").isNotNull())
    pct_millionths = "CAST(round(percent_of_expected_deaths * 1000000) AS BIGINT)"
    fast = F.expr(f"(2 * total_deaths * 100000000 + {pct_millionths}) div (2 * {pct_millionths})")
    exact = F.round(F.col("total_deaths").cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)")
                    / F.col("percent_of_expected_deaths").cast(M.MEASURE), 0).cast("bigint")
    in_range = ((F.col("total_deaths") >= 0) & (F.col("total_deaths") <= 10 ** 9)
                & (F.col("percent_of_expected_deaths") >= 0.01)
                & (F.col("percent_of_expected_deaths") <= 10 ** 6))
    weekly = usable.withColumn("_expected", F.when(in_range, fast).otherwise(exact))
    per_year = weekly.groupBy("state", M.calendar_year("week_ending_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("weeks"),
        F.sum("total_deaths").cast("bigint").alias("total_deaths"),
        F.sum("_expected").cast("bigint").alias("expected_deaths"))
    return per_year.withColumn("excess_deaths",
                               F.col("total_deaths") - F.col("expected_deaths"))


# New COVID admissions per 100k at or above which a county's hospital pressure
# counts as high (the threshold of the high community level).
HIGH_ADMISSIONS_PER_100K = 20.0


def hospital_pressure_by_state_date(county: DataFrame,
                                    threshold: float = HIGH_ADMISSIONS_PER_100K) -> DataFrame:
    """Per (state, date_updated): counties reporting admissions, counties at or above the
    threshold, their share in percent, and the highest county value with its county code.

    A county's value on a date is its greatest reported admissions rate.  Ties
    for the highest value go to the smallest county code.  Counted per county
    first (partial aggregation), then per state and date.
    """
    per_county = (county.where(F.col("covid_hospital_admissions_per_100k").isNotNull())
                  .groupBy("state", "date_updated", "county_fips")
                  .agg(F.max("covid_hospital_admissions_per_100k").alias("admissions")))
    per_date = per_county.groupBy("state", "date_updated").agg(
        F.count(F.lit(1)).cast("bigint").alias("counties_reporting"),
        F.count_if(F.col("admissions") >= threshold).cast("bigint").alias("counties_high"),
        F.max("admissions").alias("max_admissions_per_100k"),
        F.min_by("county_fips", F.struct((-F.col("admissions")).alias("a"),
                                         F.col("county_fips").alias("f")))
        .alias("county_fips_of_max"))
    return per_date.select(
        "state", "date_updated", "counties_reporting", "counties_high",
        M.percent_of("counties_high", "counties_reporting").alias("high_share_pct"),
        "max_admissions_per_100k", "county_fips_of_max")


def state_level_mix(county: DataFrame) -> DataFrame:
    """Per (state, date_updated): counties at each community level, and counties whose
    rows carry no exact level label.

    A county's level on a date is the greatest score among its rows (so a county
    reported twice counts once, at its more severe level).  Counted per county
    first (partial aggregation), then per state and date.
    """
    per_county = (county.groupBy("state", "date_updated", "county_fips")
                  .agg(F.max(M.community_level_score("covid_19_community_level")).alias("score")))
    counts = [F.count_if(F.col("score") == value).cast("bigint").alias(f"counties_{label.lower()}")
              for value, label in enumerate(M.COMMUNITY_LEVELS, start=1)]
    return per_county.groupBy("state", "date_updated").agg(
        *counts, F.count_if(F.col("score").isNull()).cast("bigint").alias("counties_unknown"))


def county_case_trend(county: DataFrame) -> DataFrame:
    """Per (county_fips, date_updated) with a case rate: the county's rate that date, its
    previous reported rate and the change.

    A county's rate on a date is the mean of its non-NULL case rates that date
    (repeated reports count as often as they occur); dates without a rate are
    skipped, so the previous rate is from the county's latest earlier date with
    one.  The state is the greatest state name among the county's rows that date.
    """
    per_report = (county.where(F.col("covid_cases_per_100k").isNotNull())
                  .groupBy("county_fips", "date_updated")
                  .agg(F.max("state").alias("state"),
                       M.exact_mean("covid_cases_per_100k").alias("case_rate")))
    previous = F.lag("case_rate").over(Window.partitionBy("county_fips").orderBy("date_updated"))
    return (per_report.withColumn("previous_case_rate", previous)
            .select("state", "county_fips", "date_updated", "case_rate", "previous_case_rate",
                    (F.col("case_rate") - F.col("previous_case_rate")).alias("case_rate_change")))


def admissions_lead_deaths(county: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per state and week (from Monday): mean county COVID admissions, and the COVID deaths of
    the weeks one and two later.

    ``county`` holds staged county rows; each counts, repeats included.  Deaths are NULL when the
    later week has no record or withholds all its counts.  Weeks are calendar weeks: a missing
    one is not bridged.
    """
    def monday(c: str):
        return F.date_trunc("week", c).cast("date")

    admissions = (county.where("state is not null and date_updated is not null")
                  .groupBy("state", monday("date_updated").alias("week_start"))
                  .agg(M.exact_mean("covid_hospital_admissions_per_100k")
                       .alias("avg_admissions_per_100k")))
    # Each week's deaths go to the two weeks that look ahead to it, so one aggregate serves both.
    ahead = deaths.where("covid_19_deaths is not null").select(
        "state", monday("week_ending_date").alias("week"), "covid_19_deaths",
        F.explode(F.array(F.lit(1), F.lit(2))).alias("weeks"))
    later = ahead.groupBy("state", F.date_sub("week", F.col("weeks") * 7).alias("week_start")).agg(
        *[F.sum(F.when(F.col("weeks") == n, F.col("covid_19_deaths"))).alias(name)
          for n, name in ((1, "deaths_1_week_later"), (2, "deaths_2_weeks_later"))])
    return admissions.join(later, ["state", "week_start"], "left")


def county_high_level_spells(stg_county: DataFrame) -> DataFrame:
    """Each county's runs of successive reports at the High community level, with their length and peaks.

    A date's level is the gravest of its rows' exact levels; dates without one are passed over.  All
    windows are over one row per county and date, so repeated rows change nothing.
    """
    peaks = {"covid_cases_per_100k": "peak_cases_per_100k", "covid_hospital_admissions_per_100k": "peak_admissions_per_100k"}
    dates = stg_county.where(F.col("date_updated").isNotNull()).groupBy("county_fips", "date_updated").agg(
        F.max(M.community_level_score("covid_19_community_level")).alias("level"),
        *[F.max(c).alias(out) for c, out in peaks.items()])
    high = F.col("level") == len(M.COMMUNITY_LEVELS)
    in_time = Window.partitionBy("county_fips").orderBy("date_updated")
    # Every date with another level ends a spell; a date without a level keeps the number of the one before it.
    numbered = dates.withColumns({
        "spell": F.count_if(~high).over(in_time),
        "last_level": F.max(F.when(F.col("level").isNotNull(), F.col("date_updated"))).over(Window.partitionBy("county_fips"))})
    in_spell = Window.partitionBy("county_fips", "spell")
    bounded = numbered.withColumns({
        "start_date": F.min(F.when(high, F.col("date_updated"))).over(in_spell),
        "end_date": F.max(F.when(high, F.col("date_updated"))).over(in_spell)})
    inside = bounded.where(F.col("date_updated").between(F.col("start_date"), F.col("end_date")))
    return inside.groupBy("county_fips", "start_date", "end_date").agg(
        F.count_if(high).alias("high_reports"), *[F.max(out).alias(out) for out in peaks.values()],
        F.max(F.col("end_date") == F.col("last_level")).alias("ongoing"))
