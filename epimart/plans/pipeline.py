"""Publishing and the daily full refresh.

``publish_layers`` exposes the staging and intermediate models as views of the
silver layer and writes the three marts as gold tables, each replaced in full.
``full_refresh`` is the daily job: ingest the three feeds, rebuild and publish
all nine models, then run the not-null checks on the published staging views
(after the marts are written, as the checks have always run).  An error-level
failure fails the run; a warning does not.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.plans import quality
from epimart.plans.build import INTERMEDIATE_MODELS, MART_MODELS, STAGING_MODELS, Models
from epimart.sources import feeds, ingest
from epimart.sources.tables import TableStore, layer_name, view_name

SILVER = "SILVER"
GOLD = "GOLD"
AUDIT = "audit"
VULNERABILITY = "mart_demographic_vulnerability"


class RefreshFailed(RuntimeError):
    """An error-level data check failed after the refresh."""

    def __init__(self, checks: DataFrame, failed: list[str]):
        super().__init__("error-level checks failed: " + ", ".join(failed))
        self.checks = checks


def publish_views(models: Models, silver: str | None = SILVER) -> None:
    """Publish the staging and intermediate models as session views."""
    for name in STAGING_MODELS + INTERMEDIATE_MODELS:
        models.model(name).createOrReplaceTempView(view_name(layer_name(silver), name))


def publish_layers(spark: SparkSession, models: Models, store: TableStore,
                   silver: str | None = SILVER, gold: str | None = GOLD) -> DataFrame:
    """Publish the models by layer; one row per model: layer, model, kind, row_count.

    Views are session views named ``<layer>_<model>``; mart tables are new
    versions in the store (the previous version stays if a write fails), also
    registered in the catalog as ``<layer>.<model>`` so SQL can read them.
    """
    silver_layer, gold_layer = layer_name(silver), layer_name(gold)
    rows = []
    publish_views(models, silver)
    for name in STAGING_MODELS + INTERMEDIATE_MODELS:
        counted = spark.table(view_name(silver_layer, name)).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"))
        rows.append(counted.select(F.lit(silver_layer).alias("layer"), F.lit(name).alias("model"),
                                   F.lit("view").alias("kind"), "row_count"))
    # The marts are written concurrently, but the vulnerability mart takes its county rows from the written
    # county mart, which has all rows with a case rate, typed and joined to their demographics.
    marts = {name: models.model(name) for name in MART_MODELS if name != VULNERABILITY}  # plans built here, once
    with ThreadPoolExecutor(max_workers=len(MART_MODELS)) as pool:
        writes = {name: pool.submit(store.replace, df, gold_layer, name) for name, df in marts.items()}
        scored = spark.read.parquet(writes["mart_geographic_analysis"].result().path)
        writes[VULNERABILITY] = pool.submit(store.replace, models.vulnerability_over(scored), gold_layer, VULNERABILITY)
        written = {name: writes[name].result().rows for name in MART_MODELS}
    for name in MART_MODELS:
        store.register(gold_layer, name)
        rows.append(spark.range(1).select(F.lit(gold_layer).alias("layer"), F.lit(name).alias("model"),
                                          F.lit("table").alias("kind"), F.lit(written[name]).cast("bigint").alias("row_count")))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def published_staging(spark: SparkSession, silver: str | None = SILVER) -> dict[str, DataFrame]:
    layer = layer_name(silver)
    return {name: spark.table(view_name(layer, name)) for name in STAGING_MODELS}


@dataclass
class RefreshResult:
    """``layers`` has the row counts of ``publish_layers``: of tables as written, of views when it is read."""

    checks: DataFrame
    succeeded: bool
    ingest: ingest.IngestReport
    layers: DataFrame


def full_refresh(spark: SparkSession, data_dir: str, store: TableStore,
                 raise_on_error: bool = True, keep_shared: bool = False) -> RefreshResult:
    """Ingest, rebuild and publish every model, then check; repeatable with the same result.

    The check results are stored as a table of the audit layer and returned
    from there.  With ``raise_on_error`` an error-level failure raises
    ``RefreshFailed`` after the results are stored.

    By default the marts read the raw tables themselves: each scan is pruned to
    the columns that mart needs, which measured faster than keeping the shared
    models.  ``keep_shared`` persists the models that several marts read
    (memory, spilling to disk) for the run instead, for clusters where the raw
    scans are the expensive part.
    """
    report = ingest.ingest_all(spark, data_dir, store)
    models = Models(*ingest.read_raw_tables(store), death_records=feeds.deaths_of_every_fetch(
        feeds.read_death_pages(spark, data_dir)))
    # Lost blocks of kept models are recomputed from the raw tables.
    reused = [models.stg_covid_deaths, models.stg_census, models.int_county_with_demographics]
    if not keep_shared:
        reused = []
    for df in reused:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        layers = publish_layers(spark, models, store)
        checks = quality.not_null_checks(published_staging(spark))
        store.replace(checks, AUDIT, "not_null_checks")
    finally:
        for df in reused:
            df.unpersist()
    stored = store.read(AUDIT, "not_null_checks")
    failed = [f"{r['model']}.{r['column_name']}"
              for r in stored.where(F.col("status") == "error").select("model", "column_name")
              .collect()]
    if failed and raise_on_error:
        raise RefreshFailed(stored, failed)
    return RefreshResult(stored, not failed, report, layers)
