"""Connected components of a graph too large for one machine.

Edges turn into stars step by step: each node's larger neighbours move to its
least neighbour, then its smaller ones do.  When nothing changes, every node
hangs on the smallest id of its component.  Only aggregations and joins on node
ids run, so a node with very many neighbours is no single task's work.

As soon as no more edges are left than one task can hold, that task finishes the
work: steps over few edges would cost little but the files of their shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.session import ensure_checkpoint_dir

EDGES_PER_TASK = 1_000_000  # some 50 MB


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of the given edges with the smallest id that it reaches, unless it is that one."""
    parts = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
    if not parts:
        return
    ids, ends = np.unique(np.concatenate([np.concatenate(side) for side in zip(*parts)]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(root != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(id, component) for every id in ``edges`` (columns a and b) but the smallest of each component.

    ``component`` is the smallest id that can be reached.  Loops, repeated edges and either
    direction are fine; null ends are ignored.  Each step is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).distinct().checkpoint()
    before, state = None, _state(edges)
    while state != before:
        if state[0] <= edges_per_task:
            edges = edges.coalesce(1).mapInArrow(_stars, "a long, b long").checkpoint()
            break
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            edges.join(least, "a").where("b = m").select("a", "b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.*").where("a <> b").distinct().checkpoint()
        before, state = state, _state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
