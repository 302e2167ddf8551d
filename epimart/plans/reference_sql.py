"""Reference SQL of the jobs, for testing them against an independent engine.

Each file in ``sql/`` holds one SELECT over the landed tables (``county_feed``,
``county_updates``, ``census_rows``, ``death_pages``) or over other entries,
which it names like tables.  ``reference_sql(name)`` resolves those names into a
single statement with one common table expression per entry, in dependency
order.  The statements are written for DuckDB and compute every rounding and
mean exactly (integer or decimal arithmetic), so they state precisely what the
Spark jobs must return.
"""

from __future__ import annotations

from importlib import resources

from epimart.functions.geography import STATES

# Direct inputs of every entry (the landed tables are not listed).
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "state_codes": (),
    "raw_county": (),
    "death_records": (),
    "raw_deaths": ("death_records",),
    "raw_census": (),
    "raw_county_updates": (),
    "stg_county_covid": ("raw_county",),
    "stg_covid_deaths": ("death_records",),
    "stg_census": ("raw_census", "state_codes"),
    "int_deaths_by_state": ("stg_covid_deaths",),
    "int_county_with_demographics": ("stg_county_covid", "stg_census"),
    "state_census": ("stg_census",),
    "int_state_demographics": ("int_deaths_by_state", "state_census"),
    "state_date_summary": ("int_county_with_demographics",),
    "state_exposure": ("int_county_with_demographics",),
    "rolling_case_rate": ("int_county_with_demographics",),
    "rolling_case_rate_by_days": ("state_date_summary",),
    "mart_public_health_kpis": ("int_deaths_by_state", "state_date_summary",
                                "rolling_case_rate"),
    "mart_geographic_analysis": ("int_county_with_demographics",),
    "healthcare_stress_positive": ("int_county_with_demographics",),
    "mart_demographic_vulnerability": ("int_state_demographics", "state_exposure"),
    "state_year_overview": ("mart_public_health_kpis",),
    "top_states_by_deaths": ("state_year_overview",),
    "entry_top_states_by_deaths": ("int_deaths_by_state",),
    "overview_headline": ("top_states_by_deaths",),
    "state_map_data": ("state_year_overview", "state_codes"),
    "top_states_each_year": ("state_year_overview",),
    "county_year_summary": ("mart_geographic_analysis",),
    "county_level_by_severity": ("mart_geographic_analysis",),
    "report_states": ("county_year_summary",),
    "top_counties_by_cases": ("county_year_summary",),
    "county_case_ranking": ("county_year_summary",),
    "top_counties_each_state": ("county_year_summary",),
    "state_year_vulnerability": ("mart_demographic_vulnerability",),
    "top_vulnerable_states": ("state_year_vulnerability",),
    "rerank_by_impact": ("top_vulnerable_states",),
    "top_vulnerable_states_each_year": ("state_year_vulnerability",),
    "poverty_vs_cases": ("mart_demographic_vulnerability", "mart_geographic_analysis"),
    "top_states_by_cases_and_poverty": ("poverty_vs_cases",),
    "outlier_states": ("top_states_by_cases_and_poverty",),
    "label_outliers": ("poverty_vs_cases", "outlier_states"),
    "report_years": ("state_year_overview", "county_year_summary", "state_year_vulnerability"),
    "state_week_scorecard": ("mart_public_health_kpis", "mart_demographic_vulnerability"),
    "not_null_checks": ("stg_county_covid", "stg_covid_deaths", "stg_census"),
    "check_summary": ("not_null_checks",),
    "suppressed_counts": ("stg_covid_deaths",),
    "repeated_county_keys": ("stg_county_covid",),
    "repeated_death_records": ("raw_deaths",),
    "unmatched_county_fips": ("stg_county_covid", "stg_census"),
    "unmatched_death_places": ("int_deaths_by_state", "state_census"),
    "week_fanout_check": ("state_date_summary",),
    "validate_census_responses": (),
    "raw_row_counts": ("raw_county", "raw_deaths", "raw_census"),
    "ingest_all_feeds": ("raw_county", "raw_deaths", "raw_census"),
    "layer_row_counts": ("stg_county_covid", "stg_covid_deaths", "stg_census",
                         "int_deaths_by_state", "int_county_with_demographics",
                         "int_state_demographics", "mart_public_health_kpis",
                         "mart_geographic_analysis", "mart_demographic_vulnerability"),
    "publish_layers": ("layer_row_counts",),
    "quarantine_county_updates": (),
    "valid_county_updates": ("quarantine_county_updates",),
    "merge_county_updates": ("stg_county_covid", "valid_county_updates"),
    "merged_county_staged": ("merge_county_updates",),
    "county_level_transitions": ("mart_geographic_analysis",),
    "state_week_trend": ("int_deaths_by_state",),
    "excess_deaths_by_state_year": ("int_deaths_by_state",),
    "hospital_pressure_by_state_date": ("int_county_with_demographics",),
    "state_level_mix": ("int_county_with_demographics",),
    "county_case_trend": ("int_county_with_demographics",),
    "admissions_lead_deaths": ("stg_county_covid", "int_deaths_by_state"),
}

# Jobs whose result is another entry, possibly over a replaced input.
# name -> (entry, {replaced entry: entry standing in for it})
ALIASES: dict[str, tuple[str, dict[str, str]]] = {
    "ingest_county_feed": ("raw_county", {}),
    "ingest_death_pages": ("raw_deaths", {}),
    "ingest_census_responses": ("raw_census", {}),
    "ingest_county_updates": ("raw_county_updates", {}),
    "stage_county_covid": ("stg_county_covid", {}),
    "stage_covid_deaths": ("stg_covid_deaths", {}),
    "stage_census": ("stg_census", {}),
    "deaths_by_state": ("int_deaths_by_state", {}),
    "county_with_demographics": ("int_county_with_demographics", {}),
    "state_demographics": ("int_state_demographics", {}),
    "public_health_kpis": ("mart_public_health_kpis", {}),
    "geographic_analysis": ("mart_geographic_analysis", {}),
    "demographic_vulnerability": ("mart_demographic_vulnerability", {}),
    "full_refresh": ("not_null_checks", {}),
    "refreshed_geographic_analysis": ("mart_geographic_analysis",
                                      {"stg_county_covid": "merged_county_staged"}),
    "refreshed_public_health_kpis": ("mart_public_health_kpis",
                                     {"stg_county_covid": "merged_county_staged"}),
    "resume_death_ingest": ("raw_deaths", {}),
    "stream_covid_deaths": ("stg_covid_deaths", {}),
    "stream_state_date_summary": ("state_date_summary", {}),
    "stream_county_updates": ("merge_county_updates", {}),
}


def _state_codes_sql() -> str:
    rows = ",\n    ".join(f"('{code}', '{name}', '{abbr}')" for code, name, abbr in STATES)
    return ("SELECT * FROM (VALUES\n    " + rows
            + "\n) AS s(state_fips, state_name, state_code)")


def _body(name: str) -> str:
    if name == "state_codes":
        return _state_codes_sql()
    return resources.files("epimart.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(set(DEPENDS_ON) | set(ALIASES))


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the landed tables.

    A replaced input is defined by the complete statement of its stand-in,
    whose own common table expressions are nested inside it and so shadow the
    outer names.
    """
    target, replaced = ALIASES.get(name, (name, {}))
    order: list[str] = []
    bodies: dict[str, str] = {}

    def visit(cte: str) -> None:
        if cte in bodies:
            return
        if cte in replaced:
            bodies[cte] = reference_sql(replaced[cte])
        else:
            bodies[cte] = _body(cte)
            for dep in DEPENDS_ON[cte]:
                visit(dep)
        order.append(cte)

    for dep in DEPENDS_ON[target]:
        visit(dep)
    if not order:
        return _body(target)
    ctes = ",\n".join(f"{cte} AS (\n{bodies[cte].rstrip().rstrip(';')}\n)" for cte in order)
    return f"WITH {ctes}\n{_body(target)}"
