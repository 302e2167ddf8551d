"""Named jobs over a folder of landed feeds.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables (``county_feed``, ``county_updates``, ``census_rows``,
``death_pages``), and returns a DataFrame.  Read-only jobs build their result
lazily; jobs that publish (ingestion, marts, refresh, merges) write through the
table store under the session's workspace and return the table they wrote.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from epimart.plans import coverage, disparities, drivers, forecast, peers, profile, quality, repair
from epimart.plans import reports, revisions, trends, updates
from epimart.plans import models as m
from epimart.plans.build import ALL_MODELS, Models
from epimart.plans.daily import daily_update
from epimart.plans.pipeline import GOLD, SILVER, full_refresh as run_full_refresh, layer_name
from epimart.plans.pipeline import publish_layers as publish, view_name
from epimart.plans.serving import ReportCache
from epimart.session import workspace
from epimart.sources import feeds
from epimart.sources.tables import TableStore


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store of one landing folder (separate folders never share tables)."""
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{workspace(spark)}/stores/{key}")


def _models(spark: SparkSession, data_dir: str) -> Models:
    return Models.from_landing(spark, data_dir)


# ---------------------------------------------------------------------------
# Ingestion and publishing
# ---------------------------------------------------------------------------


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three raw tables, as the ingestion jobs build them."""
    mo = _models(spark, data_dir)
    return quality.row_counts({feeds.RAW_COUNTY: mo.county_raw, feeds.RAW_DEATHS: mo.deaths_raw,
                               feeds.RAW_CENSUS: mo.census_raw}, "table_name", "row_count")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the nine models after a build."""
    mo = _models(spark, data_dir)
    return quality.row_counts({name: mo.model(name) for name in ALL_MODELS}, "model", "row_count")


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging and intermediate models as silver views and marts as gold tables."""
    return publish(spark, _models(spark, data_dir), store_for(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh; returns the check results (the run's outcome is in their status)."""
    return run_full_refresh(spark, data_dir, store_for(spark, data_dir),
                            raise_on_error=False).checks


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def _publish_view(name: str, models: Models) -> DataFrame:
    """Makes a staging or intermediate model readable by name, and returns it."""
    model = models.model(name)
    model.createOrReplaceTempView(view_name(layer_name(SILVER), name))
    return model


def stage_county_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed county rows that have a FIPS code (strict casts; repeats kept)."""
    return _publish_view("stg_county_covid", _models(spark, data_dir))


def stage_covid_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weekly deaths, one row per place and week-ending date."""
    return _publish_view("stg_covid_deaths", _models(spark, data_dir))


def stage_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed county demographics with the state name of the two-digit code."""
    return _publish_view("stg_census", _models(spark, data_dir))


def deaths_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly deaths with COVID and pneumonia shares, without the national total."""
    return _publish_view("int_deaths_by_state", _models(spark, data_dir))


def county_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """County series joined to census demographics, with shares and the county index."""
    return _publish_view("int_county_with_demographics", _models(spark, data_dir))


def state_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """State demographics rolled up from the county census rows."""
    return _models(spark, data_dir).state_census


def state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly state deaths joined to state demographics, with index and impact score."""
    return _publish_view("int_state_demographics", _models(spark, data_dir))


def _write_mart(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = store_for(spark, data_dir)
    store.replace(df, GOLD, name)
    store.register(GOLD, name)
    return store.read(GOLD, name)


def public_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly indicators mart (replaced in full) and return it."""
    return _write_mart(spark, data_dir, "mart_public_health_kpis",
                       _models(spark, data_dir).mart_public_health_kpis)


def geographic_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the county mart (replaced in full) and return it."""
    return _write_mart(spark, data_dir, "mart_geographic_analysis",
                       _models(spark, data_dir).mart_geographic_analysis)


def demographic_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vulnerability mart (replaced in full) and return it."""
    return _write_mart(spark, data_dir, "mart_demographic_vulnerability",
                       _models(spark, data_dir).mart_demographic_vulnerability)


def healthcare_stress_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county mart with the healthcare stress score taken positive."""
    return m.geographic_analysis(_models(spark, data_dir).int_county_with_demographics,
                                 negate_stress=False)


def state_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and report date: mean measures and distinct reporting counties."""
    return _models(spark, data_dir).state_date_summary


def state_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state over all dates: mean case rate and mean poverty share."""
    return _models(spark, data_dir).state_exposure


def rolling_case_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and report date: the row-based seven-row mean case rate."""
    return _models(spark, data_dir).rolling_case_rate


def rolling_case_rate_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and report date: the calendar seven-day mean of daily means."""
    return m.rolling_case_rate_by_days(_models(spark, data_dir).state_date_summary)


def approx_state_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state/date summary with an approximate distinct county count."""
    return quality.approx_state_date_summary(_models(spark, data_dir).int_county_with_demographics)


def approx_counties_reporting_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: rows and an approximate count of counties."""
    return quality.approx_counties_reporting_by_year(_models(spark, data_dir).stg_county_covid)


# ---------------------------------------------------------------------------
# Late deliveries
# ---------------------------------------------------------------------------


def _typed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.valid_county_updates(feeds.read_county_updates(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str, mo: Models) -> DataFrame:
    return updates.merge_county_updates(mo.stg_county_covid, _typed_updates(spark, data_dir))


def _refreshed_models(spark: SparkSession, data_dir: str) -> Models:
    store = store_for(spark, data_dir)
    mo = _models(spark, data_dir)
    store.replace(_merged(spark, data_dir, mo), "silver", "county_current")
    current = store.read("silver", "county_current").drop("batch_id")
    return mo.with_county(current)


def refreshed_geographic_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late deliveries first, then rebuild and replace the county mart."""
    return _write_mart(spark, data_dir, "mart_geographic_analysis",
                       _refreshed_models(spark, data_dir).mart_geographic_analysis)


def refreshed_public_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late deliveries first, then rebuild and replace the weekly indicators mart."""
    return _write_mart(spark, data_dir, "mart_public_health_kpis",
                       _refreshed_models(spark, data_dir).mart_public_health_kpis)


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------

def validate_census_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per census response: header, missing names, rows of the wrong width."""
    return feeds.validate_census_responses(feeds.read_census_rows(spark, data_dir))


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine not-null rules on the staging models with failing row counts."""
    mo = _models(spark, data_dir)
    return quality.not_null_checks({name: mo.model(name) for name in
                                    ("stg_county_covid", "stg_covid_deaths", "stg_census")})


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rules that pass, warn and fail with an error."""
    return quality.check_summary(not_null_checks(spark, data_dir))


def suppressed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged weekly rows with a withheld or unusable COVID death count."""
    return quality.suppressed_counts(_models(spark, data_dir).stg_covid_deaths)


def repeated_county_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """County keys (FIPS code, date) with more than one staged row."""
    return quality.repeated_county_keys(_models(spark, data_dir).stg_county_covid)


def repeated_death_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weekly records repeated per place and week."""
    return quality.repeated_death_records(_models(spark, data_dir).deaths_raw)


def unmatched_county_fips(spark: SparkSession, data_dir: str) -> DataFrame:
    """County codes without a census row, with their row counts."""
    mo = _models(spark, data_dir)
    return quality.unmatched_county_fips(mo.stg_county_covid, mo.stg_census)


def unmatched_death_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death places without a census state name, with their weeks."""
    mo = _models(spark, data_dir)
    return quality.unmatched_death_places(mo.int_deaths_by_state, mo.state_census)


def week_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """State weeks with more than one county report date."""
    return quality.week_fanout_check(_models(spark, data_dir).state_date_summary)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _overview(mo: Models) -> DataFrame:
    return reports.state_year_overview(mo.published_weekly_deaths)


def _county_summary(mo: Models) -> DataFrame:
    return reports.county_year_summary(mo.mart_geographic_analysis)


def _vulnerability_summary(mo: Models) -> DataFrame:
    return reports.state_year_vulnerability(mo.mart_demographic_vulnerability)


def _poverty_points(mo: Models, year: int) -> DataFrame:
    return reports.poverty_vs_cases(mo.mart_demographic_vulnerability,
                                    mo.mart_geographic_analysis, year)


def entry_top_states_by_deaths(spark: SparkSession, data_dir: str,
                               year: int = reports.DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The year's top states by COVID deaths from the deaths feed alone."""
    return reports.top_states_by_deaths_from_deaths(
        _models(spark, data_dir).int_deaths_by_state, year, k)


def state_year_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: COVID deaths, mean share and mean percent of expected."""
    return reports.order_overview(_overview(_models(spark, data_dir)))


def top_states_by_deaths(spark: SparkSession, data_dir: str,
                         year: int = reports.DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The year's top states by COVID deaths, ranked."""
    return reports.top_states_by_deaths(_overview(_models(spark, data_dir)), year, k)


def overview_headline(spark: SparkSession, data_dir: str,
                      year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """States shown, their deaths and mean fatality rate, over the top ten."""
    return reports.overview_headline(
        reports.top_states_by_deaths(_overview(_models(spark, data_dir)), year, 10))


def state_map_data(spark: SparkSession, data_dir: str,
                   year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """The year's state totals with postal codes for the map."""
    return reports.state_map_data(_overview(_models(spark, data_dir)), year)


def top_states_each_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year, the top ten states by COVID deaths."""
    return reports.top_states_each_year(_overview(_models(spark, data_dir)))


def county_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, county and year: mean case rate, levels and shares."""
    return reports.order_county_summary(_county_summary(_models(spark, data_dir)))


def top_counties_by_cases(spark: SparkSession, data_dir: str, state: str | None = None,
                          year: int = reports.DEFAULT_COUNTY_YEAR, k: int = 20) -> DataFrame:
    """A state's top counties by mean case rate in a year."""
    return reports.top_counties_by_cases(_county_summary(_models(spark, data_dir)), state, year, k)


def county_case_ranking(spark: SparkSession, data_dir: str, state: str | None = None,
                        year: int = reports.DEFAULT_COUNTY_YEAR) -> DataFrame:
    """The full ranking of a state's counties by mean case rate in a year."""
    return reports.top_counties_by_cases(_county_summary(_models(spark, data_dir)), state, year,
                                         None)


def top_counties_each_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every state and year, the top twenty counties by mean case rate."""
    return reports.top_counties_each_state(_county_summary(_models(spark, data_dir)))


def county_level_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-year community level taken from the greatest score."""
    return reports.county_level_by_severity(_models(spark, data_dir).mart_geographic_analysis)


def report_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States offered by the county report's selector."""
    return reports.report_states(_county_summary(_models(spark, data_dir)))


def state_year_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: mean shares, index, impact and highest tier label."""
    return reports.order_vulnerability(_vulnerability_summary(_models(spark, data_dir)))


def top_vulnerable_states(spark: SparkSession, data_dir: str,
                          year: int = reports.DEFAULT_YEAR, k: int = 15) -> DataFrame:
    """The year's fifteen most vulnerable states, ranked."""
    return reports.top_vulnerable_states(_vulnerability_summary(_models(spark, data_dir)), year, k)


def rerank_by_impact(spark: SparkSession, data_dir: str,
                     year: int = reports.DEFAULT_YEAR, k: int = 15) -> DataFrame:
    """The same fifteen states ranked by socioeconomic impact."""
    top = reports.top_vulnerable_states(_vulnerability_summary(_models(spark, data_dir)), year, k)
    return reports.rerank_by_impact(top)


def top_vulnerable_states_each_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year, the fifteen most vulnerable states."""
    return reports.top_vulnerable_states_each_year(_vulnerability_summary(_models(spark, data_dir)))


def poverty_vs_cases(spark: SparkSession, data_dir: str,
                     year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Per state for one year: mean poverty share against mean case rate."""
    return _poverty_points(_models(spark, data_dir), year)


def top_states_by_cases_and_poverty(spark: SparkSession, data_dir: str,
                                    year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """The top five states by case rate and by poverty share."""
    return reports.top_states_by_cases_and_poverty(_poverty_points(_models(spark, data_dir), year))


def outlier_states(spark: SparkSession, data_dir: str,
                   year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """States on either top-five list of the poverty and case-rate plot."""
    points = _poverty_points(_models(spark, data_dir), year)
    return reports.outlier_states(reports.top_states_by_cases_and_poverty(points))


def label_outliers(spark: SparkSession, data_dir: str,
                   year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Scatter points labelled with the state name when the state is an outlier."""
    points = _poverty_points(_models(spark, data_dir), year)
    outliers = reports.outlier_states(reports.top_states_by_cases_and_poverty(points))
    return reports.label_outliers(points, outliers)


def report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years offered by each report's year selector."""
    mo = _models(spark, data_dir)
    return reports.report_years(_overview(mo), _county_summary(mo), _vulnerability_summary(mo))


def state_week_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly indicators next to the vulnerability tiers of the same state and week."""
    mo = _models(spark, data_dir)
    return reports.state_week_scorecard(mo.mart_public_health_kpis,
                                        mo.mart_demographic_vulnerability)


# ---------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------

def county_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and report date: counties whose level rose, fell or stayed."""
    return trends.county_level_transitions(_models(spark, data_dir).mart_geographic_analysis)


def state_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and week: COVID deaths and share against the previous week."""
    return trends.state_week_trend(_models(spark, data_dir).int_deaths_by_state)


def excess_deaths_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: deaths, expected deaths and excess deaths."""
    return trends.excess_deaths_by_state_year(_models(spark, data_dir).int_deaths_by_state)


def hospital_pressure_by_state_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and report date: counties with high COVID admissions."""
    return trends.hospital_pressure_by_state_date(_models(spark, data_dir).county_by_report)


def state_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and report date: counties at each community level."""
    return trends.state_level_mix(_models(spark, data_dir).county_by_report)


def county_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and report date: case rate against the previous report."""
    return trends.county_case_trend(_models(spark, data_dir).int_county_with_demographics)


def admissions_lead_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and week: mean county admissions next to the deaths of the following two weeks."""
    mo = _models(spark, data_dir)
    return trends.admissions_lead_deaths(mo.stg_county_covid, mo.int_deaths_by_state)


# ---------------------------------------------------------------------------
# Revisions, coverage, disparities and forecast
# ---------------------------------------------------------------------------

def county_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each county report with the time it was valid; return the table."""
    store = store_for(spark, data_dir)
    history = revisions.county_revisions(_models(spark, data_dir).stg_county_covid, _typed_updates(spark, data_dir))
    store.replace(history, "silver", "county_revisions")
    return store.read("silver", "county_revisions")


def state_report_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and report date, the figures as they stood after each change."""
    return revisions.state_report_vintages(county_revision_history(spark, data_dir))


def county_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks without a county report, and how many of them arrived later."""
    return coverage.county_reporting_gaps(_models(spark, data_dir).stg_county_covid, _typed_updates(spark, data_dir))


def national_deaths_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the national death count against the sum over all places."""
    return coverage.national_deaths_reconciliation(_models(spark, data_dir).stg_covid_deaths)


def poverty_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level and year, how poverty shares and case rates go together."""
    mo = _models(spark, data_dir)
    return disparities.poverty_case_correlation(mo.mart_demographic_vulnerability, mo.mart_geographic_analysis)


def exposure_by_population_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, year and population group, the case rate that the group lived with."""
    mo = _models(spark, data_dir)
    return disparities.exposure_by_population_group(mo.stg_county_covid, mo.stg_census)


def forecast_county_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's admissions two weeks ahead, and a year of past forecasts."""
    return forecast.forecast_county_admissions(_models(spark, data_dir).stg_county_covid)


def state_summary(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Publish the marts, then answer the state summary from them by name."""
    for publish_mart in (public_health_kpis, geographic_analysis, demographic_vulnerability):
        publish_mart(spark, data_dir)
    return ReportCache(spark, store_for(spark, data_dir)).state_summary(state)


def daily_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered county batches to the full load; per model, the rows before and after, and failures."""
    return daily_update(spark, data_dir, store_for(spark, data_dir)).models


def county_high_level_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's stretches at the High community level."""
    return trends.county_high_level_spells(_models(spark, data_dir).stg_county_covid)


def quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: volume, freshness, failed checks and overall status."""
    mo = _models(spark, data_dir)
    tables = {feeds.RAW_COUNTY: ("stg_county_covid", mo.county_raw, mo.stg_county_covid.select("date_updated")),
              feeds.RAW_DEATHS: ("stg_covid_deaths", mo.deaths_raw, mo.stg_covid_deaths.select("week_ending_date")),
              feeds.RAW_CENSUS: ("stg_census", mo.census_raw, None)}
    loads = {feeds.RAW_COUNTY: feeds.read_county_feed(spark, data_dir).select("loaded_at"),
             feeds.RAW_DEATHS: feeds.read_death_pages(spark, data_dir).select("fetched_at"),
             feeds.RAW_CENSUS: feeds.read_census_rows(spark, data_dir).select("fetched_at")}
    return quality.quality_status(tables, loads, not_null_checks(spark, data_dir))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw tables: missing, distinct, most frequent and unreadable values."""
    mo = _models(spark, data_dir)
    return profile.profile_raw_tables({feeds.RAW_COUNTY: mo.county_raw, feeds.RAW_DEATHS: mo.deaths_raw,
                                       feeds.RAW_CENSUS: mo.census_raw})


def repair_missing_fips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the county records with recovered FIPS codes; return those that had none."""
    store, feed = store_for(spark, data_dir), feeds.read_county_feed(spark, data_dir)
    store.replace(repair.find_missing_fips(feed), "silver", "county_fips_repairs")
    found = store.read("silver", "county_fips_repairs")
    store.replace(repair.with_repairs(feed, found), "silver", "county_feed_repaired")
    return found.select("record_id", "county", "state", "date_updated", "candidates", "repaired_fips")


def undercounted_deaths_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, the COVID deaths that weekly totals miss."""
    mo = _models(spark, data_dir)
    return coverage.undercounted_deaths_by_state_year(mo.stg_covid_deaths, mo.deaths_raw)


def case_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how each county trait goes with case rates, the others held fixed."""
    return drivers.case_rate_drivers(_models(spark, data_dir).int_county_with_demographics)


def county_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's case rate next to that of the ten counties most like it."""
    mo = _models(spark, data_dir)
    return peers.county_peers(mo.stg_county_covid, mo.stg_census)
