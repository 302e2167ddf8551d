"""Size-checked broadcast joins.

A broadcast join ships the small side to every executor, so it is only safe
when that side has a proven size bound.  ``broadcast_if_small`` counts the rows
of the candidate side (for dimensions this is a cheap job over a few columns)
and adds the broadcast hint only under the limit; above it the join stays a
shuffle join, which adaptive execution can still split when keys are skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast.  Census and lookup rows
# are a few hundred bytes, so this keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       row_bound: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``row_bound`` is a known upper bound of the row count (for instance the
    row count of the table ``df`` is derived from); when it is given no
    counting job runs.
    """
    if row_bound is None:
        # limit(max_rows + 1) stops the count early on a large side.
        row_bound = df.limit(max_rows + 1).count()
    return F.broadcast(df) if row_bound <= max_rows else df


ROWS_PER_TASK = 250_000  # of rows that nearly all are groups of their own


def deal_out(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` into tasks of a bounded number of rows.

    For aggregates with nearly as many groups as rows: a task holds its groups in memory, so the number of
    tasks has to grow with the input.  Partial aggregation before the shuffle would save nothing and hold
    the groups of a whole input split.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
