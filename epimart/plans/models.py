"""The nine models: staging, intermediate and marts.

Each model is a function of DataFrames returning a DataFrame, so a mart is one
logical plan from the raw scans up; Catalyst prunes columns into the Parquet
scans, pushes filters down and plans the joins.

    stg_county_covid       raw county table      -> typed county rows with a FIPS code
    stg_covid_deaths       raw deaths table      -> typed weekly deaths, one per place and week
    stg_census             raw census table      -> typed county demographics
    int_deaths_by_state    stg_covid_deaths      -> cause shares, without the national total
    int_county_with_demographics  county + census -> county series with demographic shares
    int_state_demographics deaths + state census -> state series with demographics
    mart_public_health_kpis     weekly state indicators
    mart_geographic_analysis    scored county rows
    mart_demographic_vulnerability  state tiers, burden and poverty tier

Scale notes.  The county feed is the big input; the census is one row per
county and is broadcast after a size check.  The deaths feed is one row per
place and week.  The county aggregates are keyed by (state, date), never by
state alone, so a state holding a third of the rows does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.functions.casts import lenient_double, lenient_long, strict_cast, strict_date
from epimart.functions.geography import county_key, state_name
from epimart.operators.dedup import first_per_key
from epimart.operators.joins import broadcast_if_small
from epimart.operators.rolling import trailing_mean_at_date_heads

# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

STG_COUNTY_COLUMNS = (
    "county", "county_fips", "state", "county_population", "health_service_area",
    "covid_cases_per_100k", "covid_hospital_admissions_per_100k",
    "covid_inpatient_bed_utilization", "covid_19_community_level", "date_updated",
)


def stage_county_covid(raw: DataFrame) -> DataFrame:
    """Typed county rows that have a FIPS code; repeats kept, text unchanged.

    Casts are strict: text that does not parse fails the job rather than
    becoming NULL.
    """
    return type_county_rows(raw.where(F.col("COUNTY_FIPS").isNotNull()))


def type_county_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The staging projection of county records (upper-case raw names) with strict casts.

    ``carry`` names extra raw columns kept after the staged ones, lower-cased.
    """
    return raw.select(
        F.col("COUNTY").alias("county"),
        F.col("COUNTY_FIPS").alias("county_fips"),
        F.col("STATE").alias("state"),
        strict_cast("COUNTY_POPULATION", "bigint", "county_population").alias("county_population"),
        F.col("HEALTH_SERVICE_AREA").alias("health_service_area"),
        strict_cast("COVID_CASES_PER_100K", "double", "covid_cases_per_100k")
        .alias("covid_cases_per_100k"),
        strict_cast("COVID_HOSPITAL_ADMISSIONS_PER_100K", "double",
                    "covid_hospital_admissions_per_100k")
        .alias("covid_hospital_admissions_per_100k"),
        strict_cast("COVID_INPATIENT_BED_UTILIZATION", "double", "covid_inpatient_bed_utilization")
        .alias("covid_inpatient_bed_utilization"),
        F.col("COVID_19_COMMUNITY_LEVEL").alias("covid_19_community_level"),
        strict_date("DATE_UPDATED", "date_updated").alias("date_updated"),
        *[F.col(c).alias(c.lower()) for c in carry],
    )


DEATH_MEASURES = ("covid_19_deaths", "total_deaths", "pneumonia_deaths", "influenza_deaths",
                  "percent_of_expected_deaths")


def type_weekly_deaths(raw: DataFrame) -> DataFrame:
    """Weekly records with a state, typed: strict date, lenient counts and percentage."""
    weekly = raw.where(F.col("STATE").isNotNull() & (F.col("GROUP") == "By Week"))
    return weekly.select(
        F.col("STATE").alias("state"),
        strict_date("WEEK_ENDING_DATE", "week_ending_date").alias("week_ending_date"),
        F.col("MMWR_WEEK").alias("mmwr_week"),
        F.col("YEAR").alias("year"),
        lenient_long("COVID_19_DEATHS").alias("covid_19_deaths"),
        lenient_long("TOTAL_DEATHS").alias("total_deaths"),
        lenient_long("PNEUMONIA_DEATHS").alias("pneumonia_deaths"),
        lenient_long("INFLUENZA_DEATHS").alias("influenza_deaths"),
        lenient_double("PERCENT_OF_EXPECTED_DEATHS").alias("percent_of_expected_deaths"),
    )


# Which copy of a (state, week) record wins: the latest year label, then the
# latest week label, both compared as text with NULL first; then the larger
# measures, NULL last.
def latest_death_record_order():
    return (
        F.col("year").desc_nulls_first(),
        F.col("mmwr_week").desc_nulls_first(),
        *[F.col(m).desc_nulls_last() for m in DEATH_MEASURES],
    )


def stage_covid_deaths(raw: DataFrame) -> DataFrame:
    """Typed weekly deaths, one row per (state, week_ending_date)."""
    return first_per_key(type_weekly_deaths(raw), ["state", "week_ending_date"],
                         latest_death_record_order())


def stage_census(raw: DataFrame) -> DataFrame:
    """Typed county demographics with readable names and the state name."""
    def long_of(code: str, name: str):
        return strict_cast(code, "bigint", name).alias(name)

    return raw.select(
        F.col("NAME").alias("county_name"),
        F.col("STATE").alias("state_fips"),
        F.col("COUNTY").alias("county"),
        long_of("B01003_001E", "total_population"),
        long_of("B19013_001E", "median_household_income"),
        strict_cast("B01002_001E", "double", "median_age").alias("median_age"),
        long_of("B02001_002E", "white_population"),
        long_of("B02001_003E", "black_population"),
        long_of("B03003_003E", "hispanic_population"),
        long_of("B17001_002E", "poverty_population"),
        long_of("B01001_006E", "elderly_population"),
        state_name("STATE").alias("state_name"),
    )


# ---------------------------------------------------------------------------
# Intermediate
# ---------------------------------------------------------------------------

def deaths_by_state(stg_deaths: DataFrame) -> DataFrame:
    """Weekly deaths with COVID and pneumonia shares, without the national total."""
    return (stg_deaths.where(F.col("state") != "United States")
            .withColumn("covid_pct_of_total_deaths",
                        M.percent_of("covid_19_deaths", "total_deaths"))
            .withColumn("pneumonia_pct_of_total_deaths",
                        M.percent_of("pneumonia_deaths", "total_deaths")))


def county_with_demographics(stg_county: DataFrame, stg_census: DataFrame,
                             census_rows: int | None = None) -> DataFrame:
    """County series left-joined to census demographics on the county FIPS code.

    The census side is broadcast when its row count (``census_rows`` if known,
    else counted) is under the broadcast limit; otherwise both sides shuffle on
    the code and adaptive execution splits skewed codes.
    """
    census = broadcast_if_small(stg_census.select(
        county_key("state_fips", "county").alias("_census_key"),
        "total_population", "median_household_income", "median_age", "poverty_population",
        "elderly_population", "hispanic_population", "black_population"),
        row_bound=census_rows)
    joined = stg_county.join(census, F.col("county_fips") == F.col("_census_key"), "left")
    return joined.select(
        "county", "county_fips", "state", "date_updated", "covid_cases_per_100k",
        "covid_hospital_admissions_per_100k", "covid_inpatient_bed_utilization",
        "covid_19_community_level", "total_population", "median_household_income", "median_age",
        "poverty_population", "elderly_population", "hispanic_population", "black_population",
        M.percent_of("elderly_population", "total_population").alias("elderly_pct"),
        M.percent_of("poverty_population", "total_population").alias("poverty_pct"),
        M.county_vulnerability_index("elderly_population", "total_population",
                                     "covid_cases_per_100k").alias("elderly_vulnerability_index"),
    )


def state_census(stg_census: DataFrame) -> DataFrame:
    """State demographics rolled up from county rows (one row per state name, NULL included)."""
    sums = stg_census.groupBy("state_name").agg(
        F.sum("total_population").alias("total_population"),
        M.exact_mean("median_household_income").alias("avg_median_income"),
        M.exact_mean("median_age").alias("avg_median_age"),
        F.sum("elderly_population").alias("total_elderly"),
        F.sum("poverty_population").alias("total_poverty"),
        F.sum("black_population").alias("total_black"),
        F.sum("hispanic_population").alias("total_hispanic"),
    )
    return sums.withColumns({
        "elderly_pct": M.percent_of("total_elderly", "total_population"),
        "poverty_pct": M.percent_of("total_poverty", "total_population"),
    })


def state_demographics(deaths: DataFrame, states: DataFrame) -> DataFrame:
    """Weekly state deaths left-joined to state demographics on the state name.

    The state side is an aggregate with one row per state; adaptive execution
    measures it at run time and broadcasts it.
    """
    joined = deaths.join(states, deaths["state"] == states["state_name"], "left")
    return joined.select(
        deaths["state"], "week_ending_date", "covid_19_deaths", "total_deaths",
        "percent_of_expected_deaths", "covid_pct_of_total_deaths",
        states["total_population"], "avg_median_income", "avg_median_age",
        states["elderly_pct"], states["poverty_pct"],
        M.state_vulnerability_index(states["elderly_pct"], F.col("covid_pct_of_total_deaths"))
        .alias("elderly_vulnerability_index"),
        M.socioeconomic_impact(states["poverty_pct"], F.col("percent_of_expected_deaths"))
        .alias("socioeconomic_impact_score"),
    )


# ---------------------------------------------------------------------------
# County aggregates used by the marts
# ---------------------------------------------------------------------------

SUMMARY_MEASURES = (("covid_cases_per_100k", "avg_cases_per_100k"),
                    ("covid_hospital_admissions_per_100k", "avg_hospital_admissions_per_100k"),
                    ("covid_inpatient_bed_utilization", "avg_bed_utilization"))


def county_date_partials(county: DataFrame) -> DataFrame:
    """Per (state, date, county code): exact sums and counts of the three measures and the
    smallest case rate.

    Partial aggregation runs before the shuffle, and every per-date aggregate
    (means, distinct counties, the rolling mean's first values) is then taken
    from these few rows per county.
    """
    aggs = []
    for column, _ in SUMMARY_MEASURES:
        aggs += [*M.split_sum(column, column), F.count(column).alias(f"{column}__n")]
    aggs.append(F.min("covid_cases_per_100k").alias("covid_cases_per_100k__min"))
    return county.groupBy("state", "date_updated", "county_fips").agg(*aggs)


def merge_county_date_partials(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates computed over separate parts of the rows (e.g. stream
    micro-batches) for :func:`state_date_summary_of`.

    One row per (state, date) has the sums and counts, and one row per (state, date, county code)
    has the code alone: only the codes, of which there may be nearly as many as rows, are shuffled.
    """
    sums = [F.sum(f"{column}__{part}").alias(f"{column}__{part}")
            for column, _ in SUMMARY_MEASURES for part in ("high", "low", "n")]
    counties = partials.select("state", "date_updated", "county_fips").distinct()
    return partials.groupBy("state", "date_updated").agg(*sums).unionByName(counties, allowMissingColumns=True)


def _first_case_rate():
    """The case rate of a date's first county row, from per-county partial aggregates."""
    return F.min_by("covid_cases_per_100k__min", "county_fips").alias("_head")


def state_date_summary_of(partials: DataFrame, *more) -> DataFrame:
    """The state and report-date summary from per-county partial aggregates, and ``more`` of them."""
    means = [F.try_divide(M.joined_sum(column).cast("double") / 1000000,
                          F.sum(f"{column}__n")).alias(out)
             for column, out in SUMMARY_MEASURES]
    return partials.groupBy("state", "date_updated").agg(
        *means, F.count("county_fips").cast("bigint").alias("county_count"), *more)


def state_date_summary(county: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Per (state, date): mean case rate, admissions and bed use, distinct counties.

    Means are over the group's rows (repeated rows weigh twice); the distinct
    county count is the number of per-county groups, so no separate distinct
    aggregation is planned.
    """
    return state_date_summary_of(county_date_partials(county) if partials is None else partials)


def state_exposure(county: DataFrame) -> DataFrame:
    """Per state over all dates, rows with a case rate: mean case rate and poverty share."""
    return (county.where(F.col("covid_cases_per_100k").isNotNull())
            .groupBy("state").agg(
                M.exact_mean("covid_cases_per_100k").alias("avg_cases_per_100k"),
                M.exact_mean("poverty_pct").alias("avg_poverty_pct")))


def rolling_case_rate(county: DataFrame, rows: int = 7, heads: DataFrame | None = None) -> DataFrame:
    """Per (state, date): mean case rate over the date's first county row and the
    ``rows - 1`` county rows before it (rows, not days), ordered by date, FIPS code
    and case rate with NULL last.

    The first row of a date is the smallest county code's smallest case rate
    (NULL only if all its rates are NULL), read from the per-county partial
    aggregates.  ``heads`` may supply it, and further columns per date to keep.
    """
    if heads is None:
        heads = county_date_partials(county).groupBy("state", "date_updated").agg(_first_case_rate())
    return trailing_mean_at_date_heads(
        county, partition_by=["state"], date_col="date_updated", tie_col="county_fips",
        value_col="covid_cases_per_100k", rows=rows, out_col="rolling_7day_avg_cases_per_100k",
        heads=heads)


def rolling_case_rate_by_days(summary: DataFrame, days: int = 7) -> DataFrame:
    """Calendar rolling mean of each state's daily mean case rate over ``days`` days.

    A range frame over the day number: each date counts once, gaps are skipped.
    The window is over the per-date summary, one row per state and date.
    """
    day_no = F.datediff(F.col("date_updated"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("state").orderBy(day_no).rangeBetween(-(days - 1), 0)
    cases = F.col("avg_cases_per_100k")
    # Daily means carry more than six decimals; nine keep the sum exact to
    # well below a double's precision, so the result is reproducible.
    return summary.select(
        "state", "date_updated",
        F.try_divide(F.sum(cases.cast("decimal(30,9)")).over(w).cast("double"),
                     F.count(cases).over(w)).alias("rolling_7day_avg_cases_per_100k"),
        F.count(cases).over(w).cast("bigint").alias("days_covered"),
    )


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------

def public_health_kpis(deaths: DataFrame, county: DataFrame) -> DataFrame:
    """Weekly state indicators.

    Each deaths row is paired with every county summary and every rolling mean of
    the same state in the same Monday-start week, so a week with n county report
    dates yields n x n rows, as the mart has always done (see ``week_fanout_check``).
    Summary and first values come from one aggregate, so the county rows are
    read twice: for it, and for the last rows of each date.
    """
    heads = state_date_summary_of(county_date_partials(county), _first_case_rate())
    dates = rolling_case_rate(county, heads=heads)
    summary = [*[out for _, out in SUMMARY_MEASURES], "county_count"]
    weeks = dates.groupBy("state", M.week_start("date_updated").alias("_week")).agg(  # up to seven dates each
        F.collect_list(F.struct(*summary)).alias("_summaries"),
        F.collect_list(F.struct("rolling_7day_avg_cases_per_100k")).alias("_means"))
    joined = (deaths.withColumn("_week", M.week_start("week_ending_date")).join(weeks, ["state", "_week"], "left")
              .withColumn("_summary", F.explode_outer("_summaries")).withColumn("_mean", F.explode_outer("_means"))
              .select(*deaths.columns, "_summary.*", "_mean.*"))
    return joined.select(
        "state", "week_ending_date", "covid_19_deaths", "total_deaths",
        "covid_pct_of_total_deaths", "percent_of_expected_deaths",
        "pneumonia_pct_of_total_deaths", "avg_cases_per_100k",
        "avg_hospital_admissions_per_100k", "avg_bed_utilization", "county_count",
        "rolling_7day_avg_cases_per_100k",
        M.excess_death_tier("percent_of_expected_deaths").alias("excess_death_tier"),
        M.excess_death_pct("percent_of_expected_deaths").alias("excess_death_pct"),
    )


def published_weekly_deaths(deaths: DataFrame, county: DataFrame) -> DataFrame:
    """The deaths columns of the weekly indicators mart, each row as often as the mart has it.

    For reports that need no county figures: only the report dates of each state and week are
    counted, in one pass over two columns.
    """
    dates = county.select("state", "date_updated").distinct().groupBy(
        "state", M.week_start("date_updated").alias("_week")).agg(F.count(F.lit(1)).alias("_dates"))
    joined = deaths.withColumn("_week", M.week_start("week_ending_date")).join(dates, ["state", "_week"], "left")
    times = F.coalesce(F.col("_dates") * F.col("_dates"), F.lit(1))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*deaths.columns)


GEOGRAPHIC_COLUMNS = (
    "county", "county_fips", "state", "date_updated", "covid_cases_per_100k",
    "covid_hospital_admissions_per_100k", "covid_inpatient_bed_utilization",
    "covid_19_community_level", "total_population", "median_age", "elderly_pct",
    "poverty_pct", "elderly_vulnerability_index",
)


def geographic_analysis(county: DataFrame, negate_stress: bool = True) -> DataFrame:
    """Scored county rows with a case rate: community level score and stress score.

    ``negate_stress=False`` gives the positive healthcare stress score.
    """
    return county.where(F.col("covid_cases_per_100k").isNotNull()).select(
        *GEOGRAPHIC_COLUMNS,
        M.community_level_score("covid_19_community_level").alias("community_level_score"),
        M.healthcare_stress("covid_inpatient_bed_utilization",
                            "covid_hospital_admissions_per_100k",
                            negate=negate_stress).alias("healthcare_stress_score"),
    )


def demographic_vulnerability(states: DataFrame, county: DataFrame) -> DataFrame:
    """Weekly state vulnerability tiers, mortality burden and poverty tier."""
    exposure = state_exposure(county).select(
        "state",
        F.col("avg_cases_per_100k").alias("state_avg_cases_per_100k"),
        F.col("avg_poverty_pct").alias("state_avg_poverty_pct"))
    joined = states.where(F.col("state").isNotNull()).join(exposure, "state", "left")
    return joined.select(
        "state", "week_ending_date", "covid_19_deaths", "total_deaths",
        "covid_pct_of_total_deaths", "percent_of_expected_deaths", "total_population",
        "avg_median_income", "avg_median_age", "elderly_pct", "poverty_pct",
        "elderly_vulnerability_index", "socioeconomic_impact_score",
        M.vulnerability_tier("elderly_vulnerability_index").alias("vulnerability_tier"),
        M.mortality_burden("covid_pct_of_total_deaths", "percent_of_expected_deaths")
        .alias("mortality_burden_index"),
        "state_avg_cases_per_100k", "state_avg_poverty_pct",
        M.poverty_tier("state_avg_poverty_pct").alias("poverty_tier"),
    )
