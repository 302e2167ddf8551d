"""Hard negatives for contrastive training: rows of another label that score high, but below a positive.

Anchors are compared with all rows in blocks of both.  The anchors of a block form a tree
of short edges.  A row's score at an anchor tells its score at the anchor's child within the
length of the edge times the row's norm (by the Cauchy-Schwarz inequality), so most rows
are known to lie outside the wanted window of scores; only the others are scored again.

Vectors are scaled and rounded down to whole numbers, so that scores are exact and equal
on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.session import ensure_checkpoint_dir

SCALE = 256
ANCHORS = 1024  # in a block
ROWS = 4096     # in a block
_LARGEST = 2.0 ** 52  # of a squared norm; beyond it scores would not be exact in double precision


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which a tree of short edges reaches the vectors, each one's parent, and the edge's length.

    The first one has itself as parent.
    """
    squares = (vectors ** 2).sum(1)
    order, parent = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    best = np.full(len(vectors), np.inf)  # squared distance to the tree
    outside = np.ones(len(vectors), bool)
    at = 0
    for i in range(len(vectors)):
        order[i], outside[at] = at, False
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = outside & (distance < best)
        best[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(outside, best, np.inf)))
    return order, parent, np.sqrt(((vectors - vectors[parent]) ** 2).sum(1))


def best_in_windows(anchors: np.ndarray, windows: list[np.ndarray], allowed, rows: np.ndarray, ids: np.ndarray,
                    most: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and window of scores: (anchor, window, ids, scores) of the ``most`` best rows in it.

    ``windows`` has an array of (lowest, highest) for each anchor, and ``allowed`` says of an
    anchor which rows count.  Higher scores come first, then smaller ids.
    """
    order, parent, edge = spanning_tree(anchors)
    children = np.bincount(parent, minlength=len(anchors))
    norms = np.sqrt((rows ** 2).sum(1)) * (1 + 1e-12)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for step, at in enumerate(order.tolist()):
        if step:
            low, high = bounds[parent[at]]
            reach = norms * edge[at] + 1  # for rounding
            low, high = low - reach, high + reach
        else:
            low = high = rows @ anchors[at]
        counts, near = allowed(at), np.zeros(len(rows), bool)
        for least, greatest in windows[at]:
            inside = counts & (high >= least) & (low <= greatest)
            sure = low[inside & (low >= least) & (high <= greatest)]
            if len(sure) >= most:  # this many rows score at least so much
                inside &= high >= np.partition(sure, -most)[-most]
            near |= inside
        again = np.flatnonzero(near)
        scores = rows[again] @ anchors[at] if step else low[again]
        low[again] = high[again] = scores
        if children[at]:
            bounds[at] = low, high
        children[parent[at]] -= 1
        if not children[parent[at]]:
            bounds.pop(parent[at], None)
        for number, (least, greatest) in enumerate(windows[at]):
            inside = np.flatnonzero((scores >= least) & (scores <= greatest))
            if len(inside) > most:
                inside = inside[scores[inside] >= np.partition(scores[inside], -most)[-most]]
            first = inside[np.lexsort((ids[again[inside]], -scores[inside]))][:most]
            if len(first):
                yield at, number, ids[again[first]], scores[first]


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _best(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, window, id, score): the best rows in each window of each anchor, over all rows.

    ``anchors``: size, anchors (block), id, label, vector and windows; ``rows``: size, id, label,
    vector and block.  A pair of blocks is one task's work.
    """
    blocks = [side.select("size", name).distinct() for side, name in ((anchors, "anchors"), (rows, "block"))]
    pairs = blocks[0].join(blocks[1], "size")  # of blocks, not rows
    key = ["size", "anchors", "block"]
    left = anchors.join(pairs, ["size", "anchors"]).groupBy(key)
    columns = [*key, "id", "label", "vector"]  # named anew: both sides stem from one table
    right = rows.join(pairs, ["size", "block"]).select(columns).toDF(*columns).groupBy(key)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            size = left["size"][0].as_py()
            labels = pa.concat_arrays([c for side in (left, right) for c in side["label"].chunks]).dictionary_encode().indices.to_numpy()
            own, others = labels[:left.num_rows], labels[left.num_rows:]
            anchor_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            windows = [np.array([(w["low"], w["high"]) for w in ws]) for ws in left["windows"].to_pylist()]
            numbers = [[w["number"] for w in ws] for ws in left["windows"].to_pylist()]
            allowed = lambda at: ((others == own[at]) == same_label) & (ids != anchor_ids[at])
            for at, number, best, scores in best_in_windows(
                    _matrix(left["vector"], size), windows, allowed, _matrix(right["vector"], size), ids, most):
                found += [(anchor_ids[at], numbers[at][number], i, s) for i, s in zip(best, scores)]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(np.array(c, dtype=np.int64)) for c in columns], names=["anchor_id", "window", "id", "score"])

    found = left.cogroup(right).applyInArrow(compare, "anchor_id long, window long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", anchors_per_block: int = ANCHORS, rows_per_block: int = ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), at most ``negatives`` a pair.

    An anchor's positives are the ``positives`` best other rows of its label.  The negatives of a
    positive are the best rows of other labels that score from ``low_percent`` to ``high_percent``
    of what it scores.  Higher scores come first, ties by smaller id.  A score is the inner product of
    the vectors' components times 256, rounded down.  Rows without an id, label or vector, with a null or
    non-finite component, or with components of some 10^5 or more take no part.  Only vectors
    of equal length are compared.  Rows that share an id each count, but never as each other's positives.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
        F.col("_anchor").alias("is_anchor"),
        F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("finite"))
    square = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x)
    rows = rows.where(F.col("finite") & F.col("id").isNotNull() & F.col("label").isNotNull() & (square < _LARGEST)).select(
        "id", "label", "vector", F.size("vector").alias("size"), "is_anchor",
        F.monotonically_increasing_id().alias("row")).checkpoint()
    n = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    block = lambda count, most: F.pmod(F.xxhash64("row"), F.lit(max(1, math.ceil(count / most)))).cast("int")
    anchors = rows.where("is_anchor").select("size", "id", "label", "vector", block(n[1], anchors_per_block).alias("anchors"))
    rows = rows.select("size", "id", "label", "vector", block(n[0], rows_per_block).alias("block"))

    window = lambda number, low, high: F.struct(number.cast("long").alias("number"), low.cast("double").alias("low"),
                                                high.cast("double").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = _best(anchors.withColumn("windows", everything), rows, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "place").checkpoint()
    # Scores are whole numbers, so the window's ends are those of whole numbers inside it.
    low, high = (F.col("positive_score") * p for p in (low_percent, high_percent))
    wanted = near.where(low <= high).groupBy("anchor_id").agg(F.collect_list(  # of at most ``positives``
        window(F.col("place"), F.ceil(low / 100), F.floor(high / 100))).alias("windows"))
    far = _best(anchors.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id"), rows, False, negatives)
    return far.select("anchor_id", F.col("window").alias("place"), F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                      F.col("score").alias("negative_score")).join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
