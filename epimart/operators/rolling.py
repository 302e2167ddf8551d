"""Row-based trailing mean, evaluated at the first row of each date.

The weekly mart uses "the mean case rate over a state's current and six
preceding county rows", with rows ordered by date, county code and case rate,
and keeps the value of the first row of each date.  A plain window partitioned
by state would send all of a state's rows to one task; with one state holding
a large share of the data that task would be the whole job.

Only a few rows of each (state, date) group can ever be needed: the first row
of the date (where the value is taken) and the last ``n - 1`` rows (which
precede the first rows of later dates).  So:

1. per (state, date): the first row's value (``min_by``, partial aggregation),
2. per (state, date): the last ``n - 1`` rows (``row_number`` filter, which
   Catalyst limits on both sides of the shuffle),
3. a window over the per-date rows of each state (one row per date, so its
   size is the number of report dates, not the number of counties) gathers the
   tails of the ``n - 1`` previous dates, keeps the last ``n - 1`` values and
   averages them with the first row's value.

The result equals the full row-by-row window, and no step holds more than
``n`` rows per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.metrics import MEASURE


def _exact_array_mean(values):
    """Mean of the non-NULL doubles of an array column, summed exactly; NULL if none."""
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(
        present, F.lit(0).cast("decimal(30,6)"),
        lambda acc, x: (acc + x.cast(MEASURE)).cast("decimal(30,6)"))
    return F.when(F.size(present) > 0, total.cast("double") / F.size(present))


def first_values(df: DataFrame, keys: Sequence[str], tie_col: str, value_col: str,
                 out_col: str = "_head") -> DataFrame:
    """Per key: the value of the first row in (tie, value NULLs last) order."""
    value = F.col(value_col)
    order_key = F.struct(F.col(tie_col), value.isNull(), value)
    return df.groupBy(*keys).agg(F.min_by(value, order_key).alias(out_col))


def trailing_mean_at_date_heads(df: DataFrame, partition_by: Sequence[str], date_col: str,
                                tie_col: str, value_col: str, rows: int = 7,
                                out_col: str = "rolling_mean",
                                heads: DataFrame | None = None) -> DataFrame:
    """Per (partition, date): mean of the non-NULL values among the date's first row and
    the ``rows - 1`` rows before it, rows ordered by date, ``tie_col``, then value with
    NULL last.

    Tied rows have equal tie and value, so the result does not depend on how ties
    are broken.  ``heads`` may supply the first value of each date (columns: the
    partition columns, the date and ``_head``) when it is already known from an
    aggregate, which saves a pass over the rows; its further columns are kept.
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    keys = [*partition_by, date_col]
    value = F.col(value_col)
    tail_len = rows - 1
    kept = [] if heads is None else [c for c in heads.columns if c not in (*keys, "_head")]

    # 1. value of the first row of each date in (tie, value NULLs last) order
    if heads is None:
        heads = first_values(df, keys, tie_col, value_col)

    if tail_len == 0:
        per_date = heads.withColumn("_prev", F.array().cast("array<double>"))
    else:
        # 2. the last rows of each date, listed in ascending order
        w_desc = Window.partitionBy(*keys).orderBy(
            F.col(tie_col).desc(), value.desc_nulls_first())
        tails = (df.select(*keys, tie_col, value_col)
                 .withColumn("_pos", F.row_number().over(w_desc))
                 .where(F.col("_pos") <= tail_len)
                 .groupBy(*keys)
                 .agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), value.alias("v"))),
                                   asc=False).alias("_tail")))
        tails = tails.select(*keys, F.transform("_tail", lambda x: x["v"]).alias("_tail"))

        # 3. tails of the previous dates of the same partition, oldest first
        w_prev = (Window.partitionBy(*partition_by).orderBy(date_col)
                  .rowsBetween(-tail_len, -1))
        # Heads and tails meet by grouping their union, which keeps a NULL
        # partition key as its own group (an equi-join would drop it).
        per_date = (heads.select(*keys, "_head", *kept, F.lit(None).cast("array<double>").alias("_tail"))
                    .unionByName(tails.select(*keys, "_tail"), allowMissingColumns=True)
                    .groupBy(*keys)
                    .agg(*[F.max(c).alias(c) for c in ("_head", "_tail", *kept)]))
        per_date = per_date.withColumn(
            "_prev_tails",
            F.sort_array(F.collect_list(F.struct(F.col(date_col), F.col("_tail"))).over(w_prev)))
        flat = F.flatten(F.transform("_prev_tails", lambda x: x["_tail"]))
        per_date = per_date.withColumn("_flat", flat).withColumn(
            "_prev",
            F.slice("_flat", F.greatest(F.size("_flat") - (tail_len - 1), F.lit(1)), tail_len))

    window_values = F.concat(F.col("_prev"), F.array(F.col("_head")))
    return per_date.select(*keys, *kept, _exact_array_mean(window_values).alias(out_col))
