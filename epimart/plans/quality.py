"""Data-quality checks and volume counts.

* ``not_null_checks``: the nine not-null rules on the staging models, one
  aggregation pass per model, and ``check_summary`` grading them.
* Feed faults made visible: withheld death counts, repeated county keys,
  repeated death records, county codes and death places without demographics,
  state weeks with several county report dates.
* Volume counts of the raw tables and of every model.
* Approximate distinct counts (HyperLogLog++) for very large county inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.functions.casts import date_part
from epimart.functions.geography import county_key
from epimart.operators.dedup import repeated_keys

# The not-null rules: model, column and severity.  A failing 'warn' rule is
# reported but does not fail a refresh; a failing 'error' rule does.
NOT_NULL_RULES = (
    ("stg_county_covid", "county_fips", "error"),
    ("stg_county_covid", "state", "error"),
    ("stg_county_covid", "covid_cases_per_100k", "error"),
    ("stg_covid_deaths", "state", "error"),
    ("stg_covid_deaths", "week_ending_date", "error"),
    ("stg_covid_deaths", "covid_19_deaths", "warn"),
    ("stg_census", "state_fips", "error"),
    ("stg_census", "county", "error"),
    ("stg_census", "total_population", "error"),
)

CHECK_STATUSES = ("pass", "warn", "error")

# Relative standard deviation of the approximate distinct counts: 2% keeps at
# least 95% of estimates within 5% of the exact count.
APPROX_RSD = 0.02


def not_null_checks(models: Mapping[str, DataFrame], rules=NOT_NULL_RULES) -> DataFrame:
    """One row per rule: model, column_name, severity, failures, status.

    Each model is scanned once: all of its rules are counted in one
    aggregation and unpivoted into rows.
    """
    results = None
    for model in dict.fromkeys(r[0] for r in rules):
        model_rules = [r for r in rules if r[0] == model]
        counts = models[model].agg(*[
            F.count_if(F.col(col).isNull()).cast("bigint").alias(f"_f{i}")
            for i, (_, col, _) in enumerate(model_rules)])
        rows = counts.select(F.explode(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                     F.lit(sev).alias("severity"), F.col(f"_f{i}").alias("failures"))
            for i, (_, col, sev) in enumerate(model_rules)])).alias("r")).select("r.*")
        results = rows if results is None else results.unionByName(rows)
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def check_summary(checks: DataFrame) -> DataFrame:
    """Number of rules per outcome: exactly one row each for pass, warn and error."""
    totals = checks.agg(*[F.count_if(F.col("status") == s).cast("bigint").alias(s)
                          for s in CHECK_STATUSES])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).alias("rules")) for s in CHECK_STATUSES
    ])).alias("r")).select("r.*")


def suppressed_counts(stg_deaths: DataFrame) -> DataFrame:
    """Staged weekly rows with a withheld or unusable COVID death count, and all staged rows."""
    return stg_deaths.agg(
        F.count_if(F.col("covid_19_deaths").isNull()).cast("bigint").alias("suppressed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("staged_rows"))


def repeated_county_keys(stg_county: DataFrame) -> DataFrame:
    """(county_fips, date_updated) keys with more than one staged row."""
    return repeated_keys(stg_county, ["county_fips", "date_updated"]).select(
        "county_fips", "date_updated", "rows", "distinct_rows")


def repeated_death_records(deaths_raw: DataFrame) -> DataFrame:
    """Weekly raw records repeated per place and week-ending date."""
    weekly = deaths_raw.where(F.col("STATE").isNotNull() & (F.col("GROUP") == "By Week"))
    keyed = weekly.select(
        F.col("STATE").alias("_state"),
        date_part("WEEK_ENDING_DATE").alias("_week"),
        *weekly.columns)
    per_key = repeated_keys(keyed, ["_state", "_week"], count_col="records",
                            distinct_col="distinct_records")
    return per_key.select(F.col("_state").alias("state"), F.col("_week").alias("week_ending_date"),
                          "records", "distinct_records")


def unmatched_county_fips(stg_county: DataFrame, stg_census: DataFrame) -> DataFrame:
    """County codes of the county feed with no census row, and their row counts.

    Rows are counted per code first (partial aggregation), then the census
    keys are removed with an anti join.
    """
    census_keys = stg_census.select(county_key("state_fips", "county").alias("county_fips"))
    per_code = stg_county.groupBy("county_fips").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return per_code.join(census_keys, "county_fips", "left_anti")


def unmatched_death_places(deaths: DataFrame, states: DataFrame) -> DataFrame:
    """Places of the weekly deaths that match no census state name, and their weeks."""
    names = states.where(F.col("state_name").isNotNull()).select(F.col("state_name").alias("state"))
    per_place = deaths.groupBy("state").agg(F.count(F.lit(1)).cast("bigint").alias("weeks"))
    return per_place.join(names, "state", "left_anti")


def week_fanout_check(summary: DataFrame) -> DataFrame:
    """State weeks (Monday start) holding more than one county report date."""
    per_week = summary.groupBy("state", M.week_start("date_updated").alias("week_start")).agg(
        F.count_distinct("date_updated").cast("bigint").alias("report_dates"))
    return per_week.where(F.col("report_dates") > 1)


def row_counts(tables: Mapping[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    """One row per table: its name and row count (each table counted in its own job stage)."""
    result = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(
            F.lit(name).alias(name_col), count_col)
        result = row if result is None else result.unionByName(row)
    return result


def approx_counties_reporting_by_year(stg_county: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per state and calendar year: exact row count and approximate distinct counties."""
    return stg_county.groupBy("state", M.calendar_year("date_updated").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("county_fips", rsd).cast("bigint").alias("counties_approx"))


def approx_state_date_summary(county: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """The state and report-date summary with an approximate distinct county count.

    The HyperLogLog sketch merges in the partial aggregation, so unlike an
    exact distinct count it needs no shuffle of the county codes.
    """
    return county.groupBy("state", "date_updated").agg(
        M.exact_mean("covid_cases_per_100k").alias("avg_cases_per_100k"),
        M.exact_mean("covid_hospital_admissions_per_100k").alias("avg_hospital_admissions_per_100k"),
        M.exact_mean("covid_inpatient_bed_utilization").alias("avg_bed_utilization"),
        F.approx_count_distinct("county_fips", rsd).cast("bigint").alias("county_count_approx"))


def quality_status(feeds: Mapping[str, tuple[str, DataFrame, DataFrame | None]], loads: Mapping[str, DataFrame],
                   checks: DataFrame) -> DataFrame:
    """Per raw table: row count, last load, latest date and its delay in days, failures by severity, and a status.

    ``feeds`` maps a raw table to its staging model's name, the table, and the model's dates (one column,
    None without dates); ``loads`` to the times of its loads (one column).
    """
    result = None
    for name, (model, table, dates) in feeds.items():
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(model).alias("model"), "row_count",
            loads[name].select(F.max(loads[name].columns[0])).scalar().alias("loaded_at"),
            (F.lit(None).cast("date") if dates is None else dates.select(F.max(dates.columns[0])).scalar()).alias("latest_date"))
        result = row if result is None else result.unionByName(row)
    failures = checks.groupBy("model").agg(*[
        F.coalesce(F.sum(F.when(F.col("severity") == severity, F.col("failures"))), F.lit(0)).alias(out)
        for severity, out in (("error", "errors"), ("warn", "warnings"))])
    joined = result.join(failures, "model", "left").fillna(0, ["errors", "warnings"])
    return joined.select(
        "table_name", "row_count", "loaded_at", "latest_date",
        F.datediff(F.to_date("loaded_at"), "latest_date").cast("bigint").alias("days_behind"), "errors", "warnings",
        F.when(F.col("errors") > 0, "error").when(F.col("warnings") > 0, "warn").otherwise("pass").alias("status"))
