"""Streaming jobs over county records.

* ``start_state_date_partials`` keeps the state and report-date summary current
  while county records arrive.  Each micro-batch is staged, joined to the
  census like the batch model, and reduced to exact partial aggregates per
  (state, date, county code): decimal sums and counts of the three measures.
  The partials are appended once per micro-batch; the summary combines them, so
  rows arriving late for an old date still count, and the distinct county count
  is exact (one partial group per county code).
* ``start_county_updates_stream`` applies county deliveries as they arrive:
  invalid records go to the quarantine log, valid typed records to the update
  log, each micro-batch committed once.  The current county table is the merge
  of the staged base with every logged update, the same function the batch
  merge uses, so order of arrival and replays do not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epimart.plans import models as m
from epimart.plans import updates
from epimart.sources import feeds
from epimart.sources.ingest import BRONZE
from epimart.sources.tables import TableStore, stream_unit

SILVER = "silver"
SUMMARY_PARTIALS = "state_date_partials"
UPDATE_LOG = "county_updates_valid"
QUARANTINE_LOG = "county_updates_quarantine"
CURRENT_COUNTY = "county_current"


def _start(stream: DataFrame, handler, checkpoint_dir: str,
           available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.outputMode("append").foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_county_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(feeds.COUNTY_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_state_date_partials(spark: SparkSession, landing_dir: str, stg_census: DataFrame,
                              store: TableStore, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Append exact partial aggregates of each micro-batch of arriving county records."""
    records = read_county_stream(spark, landing_dir, max_files_per_trigger)
    census_rows = stg_census.count()  # the broadcast check, once for all micro-batches
    # Staged and narrowed before the micro-batches: what a batch's own plan leaves unused is read all the same.
    staged = m.stage_county_covid(feeds.county_raw(records)).select(
        "county", "county_fips", "state", "date_updated", *[column for column, _ in m.SUMMARY_MEASURES],
        "covid_19_community_level")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        county = m.county_with_demographics(batch, stg_census, census_rows)
        partials = m.county_date_partials(county).drop("covid_cases_per_100k__min")  # only the rolling mean needs it
        store.append_unit(partials, SILVER, SUMMARY_PARTIALS, stream_unit(checkpoint_dir, epoch_id))

    return _start(staged, handle, checkpoint_dir, available_now)


def current_state_date_summary(spark: SparkSession, store: TableStore) -> DataFrame:
    partials = store.read_units(SILVER, SUMMARY_PARTIALS)
    if partials is None:
        return m.state_date_summary(spark.createDataFrame(
            [], "state string, date_updated date, county_fips string, covid_cases_per_100k double, "
                "covid_hospital_admissions_per_100k double, covid_inpatient_bed_utilization double"))
    return m.state_date_summary_of(m.merge_county_date_partials(partials))


def read_update_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(feeds.COUNTY_UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_county_updates_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                                checkpoint_dir: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Quarantine and log arriving county deliveries, each micro-batch exactly once."""
    deliveries = read_update_stream(spark, landing_dir, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            store.append_unit(updates.quarantine_county_updates(batch), BRONZE, QUARANTINE_LOG,
                              stream_unit(checkpoint_dir, epoch_id))
            store.append_unit(updates.valid_county_updates(batch), SILVER, UPDATE_LOG, stream_unit(checkpoint_dir, epoch_id))
        finally:
            batch.unpersist()

    return _start(deliveries, handle, checkpoint_dir, available_now)


def logged_valid_updates(spark: SparkSession, store: TableStore) -> DataFrame | None:
    return store.read_units(SILVER, UPDATE_LOG)


def logged_quarantine(store: TableStore) -> DataFrame | None:
    return store.read_units(BRONZE, QUARANTINE_LOG)


def publish_current_county(spark: SparkSession, base: DataFrame, store: TableStore) -> DataFrame:
    """Write the current county table (base merged with every logged update) and return it."""
    logged = logged_valid_updates(spark, store)
    if logged is None:
        merged = base.select(*m.STG_COUNTY_COLUMNS, F.lit(None).cast("bigint").alias("batch_id"))
    else:
        merged = updates.merge_county_updates(base, logged)
    store.replace(merged, SILVER, CURRENT_COUNTY)
    return store.read(SILVER, CURRENT_COUNTY)
