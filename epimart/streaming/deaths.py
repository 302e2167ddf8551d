"""Streaming ingestion of the weekly deaths feed.

Page fetches land as Parquet files (``page_offset``, ``fetched_at``, ``body``)
in a landing folder.  Two Structured Streaming jobs read that folder:

* ``start_death_page_ingest`` parses every fetched page and appends its records
  to a record log, one committed unit per micro-batch (a replayed micro-batch
  is recognised and skipped).  The raw deaths table is then the records of each
  page offset's latest fetch, so a page fetched again after a restart replaces
  its earlier fetch, exactly as in the batch job.
* ``start_weekly_deaths_stream`` keeps the staged weekly deaths current with a
  stateful aggregation: one state row per (place, week) holding the best record
  so far.  The best record is the greatest of a struct ordered like the
  staging rule, so stale copies arriving after newer ones lose, and a record
  arriving twice changes nothing.

Both jobs keep their progress in a checkpoint folder and resume after a stop
without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epimart.plans.models import DEATH_MEASURES, type_weekly_deaths
from epimart.sources import feeds
from epimart.sources.ingest import BRONZE
from epimart.sources.tables import TableStore, stream_unit

SILVER = "silver"
RECORD_LOG = "death_page_records"
LIVE_WEEKLY_DEATHS = "stg_covid_deaths_live"
STAGED_DEATH_COLUMNS = ("state", "week_ending_date", "mmwr_week", "year", *DEATH_MEASURES)


def read_page_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(feeds.DEATH_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_death_page_ingest(spark: SparkSession, landing_dir: str, store: TableStore,
                            checkpoint_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Append the records of arriving page fetches to the record log, then refresh the
    raw deaths table."""
    pages = read_page_stream(spark, landing_dir, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.append_unit(feeds.death_records(batch), BRONZE, RECORD_LOG, stream_unit(checkpoint_dir, epoch_id))
        publish_raw_deaths(store)  # after a replay too: the run before may have stopped in between

    return _start(pages, handle, checkpoint_dir, available_now)


def current_raw_deaths(store: TableStore) -> DataFrame | None:
    """Raw deaths table from the record log: records of each page's latest fetch."""
    records = store.read_units(BRONZE, RECORD_LOG)
    if records is None:
        return None
    newest = records.groupBy("page_offset").agg(F.max("fetched_at").alias("fetched_at"))
    latest = records.join(newest, ["page_offset", "fetched_at"], "left_semi")
    return feeds.upper_case_names(latest.select(*feeds.DEATH_RECORD_KEYS))


def publish_raw_deaths(store: TableStore) -> None:
    raw = current_raw_deaths(store)
    if raw is not None:
        store.replace(raw, BRONZE, feeds.RAW_DEATHS)


def best_record_key():
    """Struct whose maximum is the record the staging rule keeps.

    Year and week labels: NULL first, then greatest text; measures: greatest
    first, NULL last; the remaining fields only decide between exact copies.
    """
    parts = [F.col("year").isNull(), F.col("year"), F.col("mmwr_week").isNull(),
             F.col("mmwr_week")]
    for m in DEATH_MEASURES:
        parts += [F.col(m).isNotNull(), F.col(m)]
    return F.struct(*parts, F.struct(*[F.col(c) for c in STAGED_DEATH_COLUMNS]).alias("row"))


def start_weekly_deaths_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the staged weekly deaths current while page fetches arrive."""
    records = feeds.upper_case_names(
        feeds.death_records(read_page_stream(spark, landing_dir, max_files_per_trigger))
        .select(*feeds.DEATH_RECORD_KEYS))
    best = (type_weekly_deaths(records)
            .groupBy("state", "week_ending_date")
            .agg(F.max(best_record_key()).alias("best")))

    def handle(updated: DataFrame, epoch_id: int) -> None:
        rows = updated.select("best.row.*")
        if store.exists(SILVER, LIVE_WEEKLY_DEATHS):
            current = store.read(SILVER, LIVE_WEEKLY_DEATHS)
            keys = rows.select(F.col("state").alias("_s"), F.col("week_ending_date").alias("_w"))
            # NULL-safe: a record without a week-ending date is its own key.
            kept = current.join(keys, current["state"].eqNullSafe(keys["_s"])
                                & current["week_ending_date"].eqNullSafe(keys["_w"]), "left_anti")
            rows = kept.unionByName(rows)
        store.replace(rows, SILVER, LIVE_WEEKLY_DEATHS)

    return _start(best, handle, checkpoint_dir, available_now, output_mode="update")


def current_weekly_deaths(store: TableStore) -> DataFrame:
    return store.read(SILVER, LIVE_WEEKLY_DEATHS)
