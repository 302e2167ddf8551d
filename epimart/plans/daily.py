"""The daily run after the first full load: new county deliveries into all models.

A run takes in the batches that the raw updates table lacks, sets invalid records aside,
merges the valid ones into the county table, rebuilds and publishes all models, then checks
them.  Each step replaces a table and is logged with a digest of what it was made from: the raw
tables' versions and the batches taken in.  A run that stops is resumed by running again, from the step
that is not logged yet; and a run without new batches changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.plans import quality, updates
from epimart.plans.build import ALL_MODELS, Models
from epimart.plans.pipeline import AUDIT, full_refresh, publish_layers, publish_views, published_staging
from epimart.sources import feeds, ingest
from epimart.sources.tables import TableStore

STEPS = "daily_steps"
SILVER_TABLES = "silver"


class StepLog:
    """Runs a step unless it is logged for the same inputs."""

    def __init__(self, spark: SparkSession, store: TableStore, inputs: str):
        self.spark, self.store, self.inputs = spark, store, inputs

    def run(self, step: str, work: Callable[[], object]) -> bool:
        """Whether the step had to be done."""
        unit = int.from_bytes(hashlib.sha256(f"{step}\n{self.inputs}".encode()).digest()[:8], "big", signed=True)
        if self.store.committed_units(AUDIT, STEPS).where(F.col("unit") == unit).head(1):
            return False
        work()
        entry = self.spark.createDataFrame([(step, self.inputs)], "step string, inputs string")
        self.store.append_unit(entry.withColumn("finished_at", F.current_timestamp()), AUDIT, STEPS, unit)
        return True


@dataclass
class DailyResult:
    """``models``: model, rows_before, rows_after and null_failures.  A failed run has delivered all the same."""

    models: DataFrame
    succeeded: bool
    steps_done: list[str]


def _raw_versions(store: TableStore) -> list[str | None]:
    return [store.current_version(ingest.BRONZE, name) for name in (feeds.RAW_COUNTY, feeds.RAW_DEATHS, feeds.RAW_CENSUS)]


def daily_update(spark: SparkSession, data_dir: str, store: TableStore) -> DailyResult:
    """Apply all delivered batches to the tables of the full load, which is made first if there is none."""
    published = None
    if None in _raw_versions(store):
        published = full_refresh(spark, data_dir, store, raise_on_error=False).layers
    models = Models(*ingest.read_raw_tables(store), death_records=feeds.deaths_of_every_fetch(
        feeds.read_death_pages(spark, data_dir)))
    done = []

    def do(log: StepLog, step: str, work: Callable[[], object]) -> None:
        if log.run(step, work):
            done.append(step)

    def full_load_rows() -> DataFrame:
        if published is not None:  # the marts were just written: their rows are counted, not built again
            return published.select("model", F.col("row_count").alias("rows_before"))
        return quality.row_counts({name: models.model(name) for name in ALL_MODELS}, "model", "rows_before")

    full_load = "\n".join(map(str, _raw_versions(store)))
    do(StepLog(spark, store, full_load), "count the full load",
       lambda: store.replace(full_load_rows(), AUDIT, "full_load_rows"))

    ingest.ingest_county_updates(spark, data_dir, store)  # adds each batch once
    batches = store.committed_units(ingest.BRONZE, feeds.RAW_COUNTY_UPDATES)
    taken = batches.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("unit")), F.sum("unit")).first()
    log = StepLog(spark, store, f"{full_load}\n{tuple(taken)}")
    delivered = ingest.read_county_updates_raw(spark, store)
    delivered = delivered.toDF(*[c.lower() for c in delivered.columns])
    do(log, "quarantine", lambda: store.replace(
        updates.quarantine_county_updates(delivered), ingest.BRONZE, "county_updates_quarantine"))
    do(log, "merge", lambda: store.replace(updates.merge_county_updates(
        models.stg_county_covid, updates.valid_county_updates(delivered)), SILVER_TABLES, "county_current"))

    current = models.with_county(store.read(SILVER_TABLES, "county_current").drop("batch_id"))
    do(log, "publish", lambda: store.replace(
        publish_layers(spark, current, store).select("model", F.col("row_count").alias("rows_after")), AUDIT, "current_rows"))
    publish_views(current)  # they last as long as the session
    do(log, "check", lambda: store.replace(quality.not_null_checks(published_staging(spark)), AUDIT, "daily_checks"))

    checks = store.read(AUDIT, "daily_checks")
    failures = checks.groupBy("model").agg(F.sum("failures").alias("null_failures"))
    result = store.read(AUDIT, "full_load_rows").join(store.read(AUDIT, "current_rows"), "model").join(
        failures, "model", "left").select("model", "rows_before", "rows_after", "null_failures")
    return DailyResult(result, not checks.where(F.col("status") == "error").head(1), done)
