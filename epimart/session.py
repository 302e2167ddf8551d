"""Spark session and workspace.

Jobs that write tables (ingestion, publishing, streaming checkpoints) need a
folder every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; the jobs keep their tables under ``epimart/`` inside
it.  Only in local mode, when the setting is absent, a fresh scratch folder is
taken (and registered as the checkpoint folder), as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "epimart.workspace"


def build_session(app_name: str = "epimart", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: adaptive execution, UTC, no UI.

    ``extra`` adds further settings (for example ``spark.sql.warehouse.dir``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables and checkpoints of this library's jobs."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root
    sc = spark.sparkContext
    shared = sc.getConf().get("spark.checkpoint.dir", None)
    if shared:
        root = shared.rstrip("/") + "/epimart"
    elif sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="epimart-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the workspace that no earlier run has used."""
    return f"{workspace(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session; in local mode one is made if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        sc.setCheckpointDir(f"{workspace(spark)}/checkpoints")
        current = sc.getCheckpointDir()
    return current
