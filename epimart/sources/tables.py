"""Layered Parquet tables with all-or-nothing replacement.

A table lives in ``<root>/<layer>/<name>/``.  Every replacement writes a new
version folder ``v=<version>``; Spark's file committer marks a finished write
with ``_SUCCESS``, and readers take the newest version that has the marker.  A
write that fails part-way therefore leaves the previous version in place (the
failed folder, made by this run, is removed).  Old versions stay until an
operator prunes them; they also allow reading a table as it was.

Append-once tables (late deliveries, stream epochs) keep a log of committed
units next to the data, see ``append_batches`` and ``append_unit``.

Views (the silver layer) are session views named ``<layer>_<model>``.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epimart.operators.joins import broadcast_if_small

SUCCESS_MARKER = "_SUCCESS"
DEFAULT_LAYER = "default"


def layer_name(custom: str | None, default: str = DEFAULT_LAYER) -> str:
    """The layer a model publishes to: the custom name trimmed, else the default layer."""
    if custom is None or not custom.strip():
        return default
    return custom.strip()


def view_name(layer: str, model: str) -> str:
    return f"{layer}_{model}"


@dataclass
class WriteResult:
    path: str
    rows: int


def stream_unit(checkpoint_dir: str, epoch: int) -> int:
    """The unit of a stream's epoch.  Each stream counts its epochs from 0, so its checkpoint
    folder, which a restart keeps and another stream lacks, is part of the unit."""
    digest = hashlib.sha256(f"{checkpoint_dir.rstrip('/')}\n{epoch}".encode()).digest()
    return int.from_bytes(digest[:8], "big", signed=True)


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _remove_own(self, path: str) -> None:
        """Remove a folder this process has just created (a failed write)."""
        fs, p = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    # -- replaceable tables -----------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current_version(self, layer: str, name: str) -> str | None:
        """The newest version folder with a commit marker (newest first, so one or two
        file-system calls however many versions the table has kept)."""
        table = self.table_dir(layer, name)
        for version in sorted((d for d in self._list_dirs(table) if d.startswith("v=")),
                              reverse=True):
            if self._exists(f"{table}/{version}/{SUCCESS_MARKER}"):
                return f"{table}/{version}"
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_version(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, layer: str, name: str) -> WriteResult:
        """Write ``df`` as the new version of ``layer.name`` and report the rows written.

        The row count is observed during the write itself (no second pass).
        If the write fails, the previous version stays current.
        """
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.table_dir(layer, name)}/{version}"
        observation = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        try:
            counted.write.mode("errorifexists").parquet(target)
        except Exception:
            self._remove_own(target)
            raise
        return WriteResult(target, int(observation.get["rows"]))

    def register(self, layer: str, name: str) -> str:
        """Expose the current version of ``layer.name`` in the session catalog as the
        external table ``<layer>.<name>``, creating the layer's database if missing.

        Only catalog entries change; data files are never touched.  Returns the
        qualified table name.
        """
        path = self.current_version(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        qualified = f"`{layer}`.`{name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` "
                       f"LOCATION '{self.root}/{layer}/_catalog'")
        if self.spark.catalog.tableExists(qualified):  # readers never find the table missing
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(qualified)
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        return f"{layer}.{name}"

    # -- append-once tables -------------------------------------------------
    # Data of an append-once table lives in ``data/run=<id>/``, one folder per
    # writing run; ``_commits`` logs which (unit, run) pairs are complete.  A
    # unit is a delivery batch or a stream epoch.  Readers take, for every
    # unit, the first run that committed it, so folders left by interrupted
    # runs are never read and never need deleting.

    def _commits(self, layer: str, name: str) -> DataFrame:
        log = f"{self.table_dir(layer, name)}/_commits"
        if not self._exists(log):
            return self.spark.createDataFrame([], "unit long, run string")
        return self.spark.read.schema("unit long, run string").parquet(log)

    def committed_units(self, layer: str, name: str) -> DataFrame:
        """One row per committed unit with the run whose data counts."""
        return self._commits(layer, name).groupBy("unit").agg(F.min("run").alias("run"))

    def _log_commits(self, layer: str, name: str, units: list[int], run: str) -> None:
        if units:
            (self.spark.createDataFrame([(int(u), run) for u in units], "unit long, run string")
             .coalesce(1).write.mode("append").parquet(f"{self.table_dir(layer, name)}/_commits"))

    def append_batches(self, df: DataFrame, layer: str, name: str, batch_col: str) -> int:
        """Append the batches of ``df`` the table does not hold yet; return rows added.

        The batches are written as one new run folder, partitioned by batch;
        only after that write commits are the batch ids logged.  A rerun, or a
        run after a crash at any point, therefore adds every batch exactly
        once.  The ids written are observed during the write (one id per
        batch), so the input is read once.
        """
        run = f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        done = broadcast_if_small(
            self.committed_units(layer, name).select(F.col("unit").alias(batch_col)))
        new = df.join(done, batch_col, "left_anti")
        observation = Observation(f"append_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        counted = new.observe(observation, F.count(F.lit(1)).alias("rows"),
                              F.collect_set(batch_col).alias("batches"))
        target = f"{self.table_dir(layer, name)}/data/run={run}"
        try:
            counted.write.mode("errorifexists").partitionBy(batch_col).parquet(target)
        except Exception:
            self._remove_own(target)
            raise
        metrics = observation.get
        self._log_commits(layer, name, sorted(metrics.get("batches") or []), run)
        return int(metrics.get("rows") or 0)

    def append_unit(self, df: DataFrame, layer: str, name: str, unit: int) -> bool:
        """Append ``df`` as unit ``unit`` (see ``stream_unit``) unless that unit is committed.

        Returns False when the unit was already committed (a replayed epoch).
        """
        if self.committed_units(layer, name).where(F.col("unit") == unit).limit(1).count():
            return False
        run = f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.table_dir(layer, name)}/data/run={run}"
        try:
            df.withColumn("_unit", F.lit(unit).cast("long")).write.mode("errorifexists").parquet(target)
        except Exception:
            self._remove_own(target)
            raise
        self._log_commits(layer, name, [unit], run)
        return True

    def read_units(self, layer: str, name: str, unit_col: str = "_unit") -> DataFrame | None:
        """The committed data of an append-once table (None before the first append).

        ``unit_col`` names the unit column of the data: the batch partition
        column, or ``_unit`` for stream epochs (dropped from the result).
        """
        data_dir = f"{self.table_dir(layer, name)}/data"
        if not self._exists(data_dir):
            return None
        chosen = broadcast_if_small(self.committed_units(layer, name))
        # Only folders of the expected shape are read, so a run that wrote
        # nothing (or stopped half-way) cannot confuse partition discovery.
        pattern = f"{data_dir}/run=*" if unit_col == "_unit" else f"{data_dir}/run=*/{unit_col}=*"
        data = self.spark.read.option("basePath", data_dir).parquet(pattern)
        kept = data.join(chosen, (data[unit_col].cast("long") == chosen["unit"])
                         & (data["run"] == chosen["run"]), "left_semi")
        kept = kept.drop("run")
        return kept.drop("_unit") if unit_col == "_unit" else kept
