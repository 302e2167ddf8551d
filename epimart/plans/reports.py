"""Report data sets of the four dashboard pages.

Every report is a function of the marts (and parameters) that returns a
DataFrame, so slicing by year or state, ranking and labelling stay in the
distributed plan; the page only draws the rows.

Overview page      state_year_overview, top_states_by_deaths, overview_headline,
                   state_map_data, top_states_each_year
Geographic page    county_year_summary, top_counties_by_cases, county_case_ranking,
                   top_counties_each_state, county_level_by_severity, report_states
Vulnerability page state_year_vulnerability, top_vulnerable_states, rerank_by_impact,
                   top_vulnerable_states_each_year
Poverty page       poverty_vs_cases, top_states_by_cases_and_poverty, outlier_states,
                   label_outliers
Selectors          report_years, report_states
Combined           state_week_scorecard

Rankings break ties by name (code-point order) and put NULL measures last, so
every rank is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.functions.geography import postal_code
from epimart.operators.topk import rank_all, rank_within_groups, top_k, top_k_per_group

DEFAULT_YEAR = 2021
DEFAULT_COUNTY_YEAR = 2022
EXCLUDED_FROM_POVERTY_REPORT = "Puerto Rico"
NATIONAL_TOTAL = "United States"

# ---------------------------------------------------------------------------
# Overview
# ---------------------------------------------------------------------------


def state_year_overview(kpis: DataFrame) -> DataFrame:
    """Per state and calendar year: COVID deaths, mean COVID share, mean percent of expected.

    Rows repeated by the mart's week pairing count as often as they occur.
    """
    rows = kpis.where((F.col("state") != NATIONAL_TOTAL) & F.col("covid_19_deaths").isNotNull())
    return (rows.groupBy("state", M.calendar_year("week_ending_date").alias("year"))
            .agg(F.sum("covid_19_deaths").cast("bigint").alias("total_covid_deaths"),
                 M.exact_mean("covid_pct_of_total_deaths").alias("avg_fatality_rate"),
                 M.exact_mean("percent_of_expected_deaths").alias("avg_excess_mortality")))


def order_overview(overview: DataFrame) -> DataFrame:
    """Presentation order of the overview table: year, then deaths descending."""
    return overview.orderBy("year", F.col("total_covid_deaths").desc_nulls_last(), "state")


def deaths_order():
    return (F.col("total_covid_deaths").desc_nulls_last(), F.col("state").asc_nulls_last())

OVERVIEW_COLUMNS = ("state", "total_covid_deaths", "avg_fatality_rate", "avg_excess_mortality")


def top_states_by_deaths(overview: DataFrame, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The year's ``k`` states with most COVID deaths, ranked 1..k."""
    of_year = overview.where(F.col("year") == year).select(*OVERVIEW_COLUMNS)
    return top_k(of_year, deaths_order(), k).select("rank", *OVERVIEW_COLUMNS)


def top_states_by_deaths_from_deaths(deaths: DataFrame, year: int = DEFAULT_YEAR,
                                     k: int = 10) -> DataFrame:
    """The year's ``k`` states with most COVID deaths from the weekly deaths alone.

    Needs no county data: it equals ``top_states_by_deaths`` whenever no state
    has two county report dates in one week.  The year filter reaches the
    deaths rows before the aggregation.
    """
    rows = deaths.where(F.col("covid_19_deaths").isNotNull()
                        & (M.calendar_year("week_ending_date") == year))
    per_state = rows.groupBy("state").agg(
        F.sum("covid_19_deaths").cast("bigint").alias("total_covid_deaths"),
        M.exact_mean("covid_pct_of_total_deaths").alias("avg_fatality_rate"),
        M.exact_mean("percent_of_expected_deaths").alias("avg_excess_mortality"))
    return top_k(per_state, deaths_order(), k).select("rank", *OVERVIEW_COLUMNS)


def overview_headline(top_states: DataFrame) -> DataFrame:
    """States shown, their total COVID deaths and mean fatality rate (over the shown rows only)."""
    return top_states.agg(
        F.count(F.lit(1)).cast("bigint").alias("states_shown"),
        F.sum("total_covid_deaths").cast("bigint").alias("total_covid_deaths"),
        F.avg("avg_fatality_rate").alias("avg_fatality_rate"))


def state_map_data(overview: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's state totals with postal codes; places without one leave the map."""
    of_year = overview.where(F.col("year") == year).withColumn("state_code", postal_code("state"))
    return of_year.where(F.col("state_code").isNotNull()).select(
        "state", "state_code", "year", "total_covid_deaths", "avg_fatality_rate",
        "avg_excess_mortality")


def top_states_each_year(overview: DataFrame, k: int = 10) -> DataFrame:
    """For every year, the ``k`` states with most COVID deaths."""
    return top_k_per_group(overview, ["year"], deaths_order(), k).select(
        "year", "rank", *OVERVIEW_COLUMNS)


# ---------------------------------------------------------------------------
# Geographic
# ---------------------------------------------------------------------------


def county_year_summary(geographic: DataFrame) -> DataFrame:
    """Per state, county name and calendar year over rows with a case rate.

    ``community_level`` is the greatest label in code-point order, as the page
    has always shown it ('Medium' > 'Low' > 'High'); see
    ``county_level_by_severity`` for the label that agrees with the score.
    """
    rows = geographic.where(F.col("covid_cases_per_100k").isNotNull())
    means = {"covid_cases_per_100k": "avg_cases_per_100k", "elderly_pct": "elderly_pct",
             "poverty_pct": "poverty_pct"}
    # The greatest of a text column needs sorted rows: it is taken over one row per label.
    per_label = rows.groupBy("state", "county", M.calendar_year("date_updated").alias("year"),
                             "covid_19_community_level").agg(
        F.max("community_level_score").alias("score"),
        *[F.sum(F.col(c).cast(M.MEASURE)).alias(f"{c}_sum") for c in means],
        *[F.count(c).alias(f"{c}_count") for c in means])
    summary = per_label.groupBy("state", "county", "year").agg(
        F.max("covid_19_community_level").alias("community_level"),
        F.max("score").alias("community_level_score"),
        *[F.try_divide(F.sum(f"{c}_sum").cast("double"), F.sum(f"{c}_count")).alias(name)
          for c, name in means.items()])
    return summary.select("state", "county", "year", "avg_cases_per_100k", "community_level",
                          "elderly_pct", "poverty_pct", "community_level_score")


def order_county_summary(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("state").asc_nulls_last(), F.col("county").asc_nulls_last(),
                           "year")


def county_level_by_severity(geographic: DataFrame) -> DataFrame:
    """County-year community level taken from the greatest score, so label and score agree."""
    per_year = (geographic.groupBy("state", "county",
                                   M.calendar_year("date_updated").alias("year"))
                .agg(F.max("community_level_score").alias("community_level_score")))
    return per_year.select(
        "state", "county", "year",
        M.community_level_label("community_level_score").alias("community_level"),
        "community_level_score")


def cases_order():
    return (F.col("avg_cases_per_100k").desc_nulls_last(), F.col("county").asc_nulls_last())
COUNTY_RANK_COLUMNS = ("county", "avg_cases_per_100k", "community_level",
                       "community_level_score", "elderly_pct", "poverty_pct")


def report_states(county_summary: DataFrame) -> DataFrame:
    """States offered by the county report's selector, in code-point order."""
    return (county_summary.where(F.col("state").isNotNull()).select("state").distinct()
            .orderBy("state"))


def first_report_state(county_summary: DataFrame) -> DataFrame:
    """Default state of the county report: the first selectable state, as a one-row frame."""
    return (county_summary.where(F.col("state").isNotNull())
            .agg(F.min("state").alias("state")))


def top_counties_by_cases(county_summary: DataFrame, state: str | None = None,
                          year: int = DEFAULT_COUNTY_YEAR, k: int | None = 20) -> DataFrame:
    """A state's ``k`` counties with the highest mean case rate in a year.

    ``k=None`` gives the full ranking (the county table).  The state defaults to
    the first state of the selector; that choice stays in the plan as a join
    with the one-row aggregate, so no value travels through the driver.
    """
    of_year = county_summary.where(F.col("year") == year)
    if state is None:
        rows = of_year.join(F.broadcast(first_report_state(county_summary)), "state", "left_semi")
    else:
        rows = of_year.where(F.col("state") == F.lit(state))
    rows = rows.select(*COUNTY_RANK_COLUMNS)
    if k is None:
        ranked = rank_all(rows, cases_order())
    else:
        ranked = top_k(rows, cases_order(), k)
    return ranked.select("rank", *COUNTY_RANK_COLUMNS)


def top_counties_each_state(county_summary: DataFrame, k: int = 20) -> DataFrame:
    """For every state and year, the ``k`` counties with the highest mean case rate."""
    rows = county_summary.where(F.col("state").isNotNull())
    return top_k_per_group(rows, ["state", "year"], cases_order(), k).select(
        "state", "year", "rank", "county", "avg_cases_per_100k", "community_level",
        "community_level_score")


# ---------------------------------------------------------------------------
# Vulnerability
# ---------------------------------------------------------------------------


def state_year_vulnerability(vulnerability: DataFrame) -> DataFrame:
    """Per state and calendar year: mean shares, index and impact; greatest tier label.

    The tier is the greatest label in code-point order, as the page has always
    shown it ('Medium Risk' > 'Low Risk' > 'High Risk').
    """
    rows = vulnerability.where(F.col("state").isNotNull())
    return (rows.groupBy("state", M.calendar_year("week_ending_date").alias("year"))
            .agg(M.exact_mean("elderly_pct").alias("avg_elderly_pct"),
                 M.exact_mean("poverty_pct").alias("avg_poverty_pct"),
                 M.exact_mean("elderly_vulnerability_index").alias("avg_vulnerability"),
                 M.exact_mean("socioeconomic_impact_score").alias("avg_socioeconomic_impact"),
                 F.max("vulnerability_tier").alias("vulnerability_tier")))


def order_vulnerability(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("avg_vulnerability").desc_nulls_last(), "state", "year")


def vulnerability_order():
    return (F.col("avg_vulnerability").desc_nulls_last(), F.col("state").asc_nulls_last())
VULNERABILITY_COLUMNS = ("state", "avg_elderly_pct", "avg_poverty_pct", "avg_vulnerability",
                         "avg_socioeconomic_impact", "vulnerability_tier")


def top_vulnerable_states(summary: DataFrame, year: int = DEFAULT_YEAR, k: int = 15) -> DataFrame:
    """The year's ``k`` states with the highest mean vulnerability index."""
    of_year = summary.where(F.col("year") == year).select(*VULNERABILITY_COLUMNS)
    return top_k(of_year, vulnerability_order(), k).select("rank", *VULNERABILITY_COLUMNS)


def rerank_by_impact(top_vulnerable: DataFrame) -> DataFrame:
    """The same top rows, re-ranked by socioeconomic impact score."""
    order = (F.col("avg_socioeconomic_impact").desc_nulls_last(), F.col("state").asc_nulls_last())
    ranked = rank_within_groups(top_vulnerable, [], order, rank_col="impact_rank")
    return ranked.select("impact_rank", "state", "avg_socioeconomic_impact", "avg_vulnerability")


def top_vulnerable_states_each_year(summary: DataFrame, k: int = 15) -> DataFrame:
    """For every year, the ``k`` states with the highest mean vulnerability index."""
    return top_k_per_group(summary, ["year"], vulnerability_order(), k).select(
        "year", "rank", "state", "avg_vulnerability", "avg_socioeconomic_impact",
        "vulnerability_tier")


# ---------------------------------------------------------------------------
# Poverty and case rate
# ---------------------------------------------------------------------------


def poverty_vs_cases(vulnerability: DataFrame, geographic: DataFrame,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state for one year: mean weekly poverty share against mean county case rate.

    Each side is averaged on its own before the join (one row per state each),
    which gives the same means as averaging over the state-by-state pairing of
    all weekly and county rows without building that pairing.
    """
    v = (vulnerability.where(F.col("state").isNotNull()
                             & (M.calendar_year("week_ending_date") == year))
         .groupBy("state").agg(M.exact_mean("poverty_pct").alias("avg_poverty_pct")))
    g = (geographic.where(M.calendar_year("date_updated") == year)
         .groupBy("state").agg(M.exact_mean("covid_cases_per_100k").alias("avg_cases_per_100k")))
    return v.join(g, "state", "inner").select("state", "avg_poverty_pct", "avg_cases_per_100k")


def scatter_points(points: DataFrame) -> DataFrame:
    """Points of the scatter plot: no Puerto Rico, both means present."""
    return points.where((F.col("state") != EXCLUDED_FROM_POVERTY_REPORT)
                        & F.col("avg_poverty_pct").isNotNull()
                        & F.col("avg_cases_per_100k").isNotNull())


def top_states_by_cases_and_poverty(points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest mean case rate and the ``k`` with the highest poverty."""
    kept = scatter_points(points)
    lists = []
    for measure, column in (("cases", "avg_cases_per_100k"), ("poverty", "avg_poverty_pct")):
        values = kept.select("state", F.col(column).alias("value"))
        ranked = top_k(values, (F.col("value").desc_nulls_last(), F.col("state").asc_nulls_last()), k)
        lists.append(ranked.select(F.lit(measure).alias("measure"), "rank", "state", "value"))
    return lists[0].unionByName(lists[1])


def outlier_states(top_lists: DataFrame) -> DataFrame:
    """States on either top list, once each."""
    return top_lists.select("state").distinct()


def label_outliers(points: DataFrame, outliers: DataFrame) -> DataFrame:
    """Scatter points labelled with the state name when the state is an outlier, else ''.

    The outlier list has at most ``2k`` rows, so it is broadcast.
    """
    kept = scatter_points(points)
    marks = F.broadcast(outliers.select(F.col("state").alias("_outlier")))
    joined = kept.join(marks, kept["state"] == marks["_outlier"], "left")
    return joined.select("state", "avg_poverty_pct", "avg_cases_per_100k",
                         F.when(F.col("_outlier").isNotNull(), F.col("state"))
                         .otherwise(F.lit("")).alias("label"))


# ---------------------------------------------------------------------------
# Selectors and combined views
# ---------------------------------------------------------------------------


def report_years(overview: DataFrame, county_summary: DataFrame,
                 vulnerability_summary: DataFrame) -> DataFrame:
    """Years offered by each report's year selector."""
    def years(df: DataFrame, report: str) -> DataFrame:
        return (df.where(F.col("year").isNotNull())
                .select(F.lit(report).alias("report"), "year").distinct())

    return (years(overview, "overview")
            .unionByName(years(county_summary, "geographic"))
            .unionByName(years(vulnerability_summary, "vulnerability"))
            .orderBy("report", "year"))


def state_week_scorecard(kpis: DataFrame, vulnerability: DataFrame) -> DataFrame:
    """Weekly indicators next to the vulnerability tiers of the same state and week."""
    v = vulnerability.select(
        "state", "week_ending_date", "vulnerability_tier", "mortality_burden_index",
        "socioeconomic_impact_score", "poverty_tier")
    joined = kpis.join(v, ["state", "week_ending_date"], "left")
    return joined.select(
        "state", "week_ending_date", "covid_19_deaths", "avg_cases_per_100k",
        "rolling_7day_avg_cases_per_100k", "county_count", "excess_death_tier",
        "vulnerability_tier", "mortality_burden_index", "socioeconomic_impact_score",
        "poverty_tier")
