"""Report queries over the published tables, computed once until a table is replaced.

The dashboard asks the same questions many times between refreshes.
``ReportCache`` runs a SQL text (with named parameters) over the published
views and tables once, keeps the result cached on the executors, and serves
later requests for the same text and parameters from that cache.  For the tables
that a request names, it looks up the current version first: a result that rests on
a replaced version is dropped and computed anew.  ``refresh`` drops every result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epimart.sources.tables import TableStore

GOLD = "GOLD"
VULNERABILITY, KPIS, COUNTIES = "mart_demographic_vulnerability", "mart_public_health_kpis", "mart_geographic_analysis"

#: Per state: death toll, the latest week's count and tiers, and the case rate of the latest county report.
#: Repeated weekly rows of the indicators mart change nothing, as only their greatest value counts.
STATE_SUMMARY = f"""
WITH weeks AS (
  SELECT state, sum(covid_19_deaths) AS total_covid_deaths, max(total_population) AS total_population,
         max(week_ending_date) AS latest_week,
         max_by(struct(covid_19_deaths, vulnerability_tier), week_ending_date) AS latest
  FROM {GOLD}.{VULNERABILITY} WHERE :state IS NULL OR state = :state GROUP BY state),
indicators AS (
  SELECT state, max_by(excess_death_tier, week_ending_date) AS excess_death_tier
  FROM {GOLD}.{KPIS} GROUP BY state),
reports AS (
  SELECT state, max(date_updated) AS latest_report_date, max_by(cases, date_updated) AS avg_cases_per_100k
  FROM (SELECT state, date_updated, avg(covid_cases_per_100k) AS cases
        FROM {GOLD}.{COUNTIES} GROUP BY state, date_updated) GROUP BY state)
SELECT state, total_covid_deaths, total_population,
       CASE WHEN total_population > 0 THEN total_covid_deaths / total_population * 100000 END AS covid_deaths_per_100k,
       latest_week, latest.covid_19_deaths AS latest_covid_deaths, excess_death_tier,
       latest.vulnerability_tier AS vulnerability_tier, latest_report_date, avg_cases_per_100k
FROM weeks LEFT JOIN indicators USING (state) LEFT JOIN reports USING (state)
"""


class ReportCache:
    """``store`` holds the tables that requests may name; without it only ``refresh`` drops results."""

    def __init__(self, spark: SparkSession, store: TableStore | None = None):
        self.spark, self.store = spark, store
        self._results: dict[tuple, tuple[tuple, DataFrame]] = {}

    def query(self, text: str, args: dict | None = None, tables: Sequence[tuple[str, str]] = ()) -> DataFrame:
        """The result of ``text`` with ``args`` bound as named parameters, cached.

        ``tables`` names the (layer, table) pairs of the store that the text reads.
        """
        key = (text, tuple(sorted((args or {}).items())))
        versions = tuple(self.store.current_version(*table) for table in tables)
        known = self._results.get(key)
        if known and known[0] == versions:
            return known[1]
        if known:
            known[1].unpersist()
        for table in tables:  # another session may have replaced it
            self.store.register(*table)
        self._results[key] = versions, self.spark.sql(text, args=args or None).cache()
        return self._results[key][1]

    def state_summary(self, state: str | None = None) -> DataFrame:
        """The summary of one state (exact name), or of all, from the published marts."""
        return self.query(STATE_SUMMARY, {"state": state}, [(GOLD, t) for t in (VULNERABILITY, KPIS, COUNTIES)])

    def refresh(self) -> None:
        """Forget every cached result (after the published tables changed)."""
        for _, df in self._results.values():
            df.unpersist()
        self._results.clear()
