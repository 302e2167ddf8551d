"""Wiring of the nine models over a set of raw tables.

``Models`` takes the three raw tables (as DataFrames) and exposes every model
as a lazily built DataFrame.  Each model is built once per ``Models`` object, so
a job that uses a model twice reuses the same plan (and Spark reuses its
exchanges).  ``Models.from_landing`` reads the landed feeds directly; the
refresh job builds ``Models`` over the published raw tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from epimart.operators.joins import deal_out
from epimart.plans import models as m
from epimart.sources import feeds

# Model names, by layer, in build order.
STAGING_MODELS = ("stg_county_covid", "stg_covid_deaths", "stg_census")
INTERMEDIATE_MODELS = ("int_deaths_by_state", "int_county_with_demographics",
                       "int_state_demographics")
MART_MODELS = ("mart_public_health_kpis", "mart_geographic_analysis",
               "mart_demographic_vulnerability")
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS

DEALT_OUT_ABOVE_ROWS = 1_000_000  # fewer county rows fit any task's memory


class Models:
    """The models over three raw tables (upper-case text columns)."""

    def __init__(self, county_raw: DataFrame, deaths_raw: DataFrame, census_raw: DataFrame,
                 census_rows: int | None = None, death_records: DataFrame | None = None):
        """``death_records`` holds the deaths of every page fetch, from which staging chooses
        (default: those of the raw table, the latest fetches).  ``census_rows`` bounds the census row count (one cheap count of the landed or
        raw census table); it lets the census join be broadcast without another job."""
        self.county_raw = county_raw
        self.deaths_raw = deaths_raw
        self.census_raw = census_raw
        self.census_rows = census_rows
        self.death_records = deaths_raw if death_records is None else death_records

    @classmethod
    def from_landing(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Models over the landed feeds in ``data_dir`` (no raw table is written)."""
        rows = feeds.read_census_rows(spark, data_dir)
        bound = rows.count()  # answered from Parquet footers
        pages = feeds.read_death_pages(spark, data_dir)
        return cls(
            feeds.county_raw(feeds.read_county_feed(spark, data_dir)),
            feeds.deaths_raw(pages),
            feeds.census_raw(rows, row_bound=bound),
            census_rows=bound,
            death_records=feeds.deaths_of_every_fetch(pages),
        )

    def with_county(self, stg_county: DataFrame) -> "Models":
        """The same models with another staged county table (e.g. after merging updates)."""
        other = Models(self.county_raw, self.deaths_raw, self.census_raw, self.census_rows,
                       self.death_records)
        other.__dict__["stg_county_covid"] = stg_county
        other.__dict__["stg_census"] = self.stg_census
        other.__dict__["stg_covid_deaths"] = self.stg_covid_deaths
        return other

    # staging
    @cached_property
    def stg_county_covid(self) -> DataFrame:
        return m.stage_county_covid(self.county_raw)

    @cached_property
    def stg_covid_deaths(self) -> DataFrame:
        return m.stage_covid_deaths(self.death_records)

    @cached_property
    def stg_census(self) -> DataFrame:
        return m.stage_census(self.census_raw)

    # intermediate
    @cached_property
    def int_deaths_by_state(self) -> DataFrame:
        return m.deaths_by_state(self.stg_covid_deaths)

    @cached_property
    def int_county_with_demographics(self) -> DataFrame:
        return m.county_with_demographics(self.stg_county_covid, self.stg_census,
                                          self.census_rows)

    @cached_property
    def state_census(self) -> DataFrame:
        return m.state_census(self.stg_census)

    @cached_property
    def int_state_demographics(self) -> DataFrame:
        return m.state_demographics(self.int_deaths_by_state, self.state_census)

    # county aggregates
    @cached_property
    def county_by_report(self) -> DataFrame:
        """The county series for aggregates per state, date and county: a large one is dealt out by these."""
        rows = self.stg_county_covid.count()  # reads one column
        county = self.int_county_with_demographics
        return county if rows <= DEALT_OUT_ABOVE_ROWS else deal_out(county, ["state", "date_updated", "county_fips"], rows)

    @cached_property
    def state_date_summary(self) -> DataFrame:
        return m.state_date_summary(self.county_by_report)

    @cached_property
    def state_exposure(self) -> DataFrame:
        return m.state_exposure(self.int_county_with_demographics)

    @cached_property
    def rolling_case_rate(self) -> DataFrame:
        return m.rolling_case_rate(self.int_county_with_demographics)

    # marts
    @cached_property
    def mart_public_health_kpis(self) -> DataFrame:
        return m.public_health_kpis(self.int_deaths_by_state, self.int_county_with_demographics)

    @cached_property
    def published_weekly_deaths(self) -> DataFrame:
        """The deaths columns of the weekly indicators mart."""
        return m.published_weekly_deaths(self.int_deaths_by_state, self.stg_county_covid)

    @cached_property
    def mart_geographic_analysis(self) -> DataFrame:
        return m.geographic_analysis(self.int_county_with_demographics)

    @cached_property
    def mart_demographic_vulnerability(self) -> DataFrame:
        return m.demographic_vulnerability(self.int_state_demographics,
                                           self.int_county_with_demographics)

    def vulnerability_over(self, county: DataFrame) -> DataFrame:
        """The vulnerability mart over county rows that may lack those without a case rate, such as a written county mart."""
        return m.demographic_vulnerability(self.int_state_demographics, county)

    def model(self, name: str) -> DataFrame:
        if name not in ALL_MODELS:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)
