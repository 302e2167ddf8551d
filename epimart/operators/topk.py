"""Ranking and top-k.

* ``top_k``: the first ``k`` rows of a whole DataFrame.  ``orderBy(...).limit(k)``
  is planned as a distributed take-ordered (each task keeps its own best ``k``),
  and only those ``k`` rows are numbered.
* ``top_k_per_group``: the first ``k`` rows of every group.  A ``row_number``
  filter, which Catalyst limits on both sides of the shuffle.
* ``rank_within_groups``: the full ranking of every group (no limit), for
  groups of bounded size.
* ``rank_all``: the full ranking of a whole DataFrame of any size, without
  putting it in one task: a range-partitioned sort, positions within each
  partition, and per-partition offsets (one row per partition).

Every order must end in a unique key so that ranks are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k."""
    best = df.orderBy(*order).limit(k)
    # Numbering k rows: a single small partition is fine here.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("bigint"))


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank") -> DataFrame:
    """Every row with its gap-free rank within its group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Every row with its gap-free rank 1..n in ``order``, computed without a single-task window.

    The rows are range-partitioned and sorted on the order, then checkpointed
    (to the session's checkpoint folder) so that partition contents stay fixed
    for the two passes that follow: one counts the rows of each partition, the
    other numbers rows within their partition.  A partition's offset is the
    number of rows in the partitions before it; that table has one row per
    partition and is broadcast.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ordered = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint()
    numbered = ordered.withColumn("_id", F.monotonically_increasing_id()).select(
        "*", F.shiftright("_id", 33).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop(
        "_id", "_part", "_pos", "_offset")
