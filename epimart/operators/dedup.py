"""Keep one row per key.

``first_per_key`` ranks rows of a key with ``row_number`` and keeps the first.
Catalyst plans a ``row_number() ... = 1`` filter with a window group limit on
both sides of the shuffle, so each map task already drops all but its best row
per key before anything is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.operators.joins import broadcast_if_small


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order`` (NULL keys form their own group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def repeated_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rows",
                  distinct_col: str = "distinct_rows") -> DataFrame:
    """Keys with more than one row, their row count and number of distinct rows.

    Distinct rows compare every column, NULLs equal.  Only rows of repeated
    keys are ever shuffled whole: the keys are counted first (partial
    aggregation, a few bytes per key), the repeated ones are kept with a semi
    join, and only those rows are grouped by their full content.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    # Renamed so the semi join cannot confuse the two sides of this self join.
    marks = broadcast_if_small(per_key.select(*[F.col(k).alias(f"_key{i}")
                                                for i, k in enumerate(keys)]))
    matches = None
    for i, k in enumerate(keys):
        term = df[k].eqNullSafe(marks[f"_key{i}"])
        matches = term if matches is None else matches & term
    repeated = df.join(marks, matches, "left_semi")
    distinct_rows = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias(count_col),
        F.count(F.lit(1)).cast("bigint").alias(distinct_col))
