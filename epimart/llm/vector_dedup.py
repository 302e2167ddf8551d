"""Near-duplicate embeddings by random hyperplanes, exact cosines and connected components.

Equal vectors are one vector with a weight.  The signs of a vector's products with
random hyperplanes are its signature; in each of several tables, vectors with one
label and one signature meet, and exact cosines decide.  A pair that meets in
several tables counts in the first.  Signatures grow with the logarithm of the
number of vectors, and tables with them, so that buckets stay small and a pair at
the threshold is missed with a probability of at most ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.components import connected_components
from epimart.session import ensure_checkpoint_dir

MISS = 0.0005
BLOCK = 1024  # vectors compared at once; larger buckets are compared block by block
_KEY = ["label", "size", "table", "signature", "left", "right"]


def plan_tables(vectors: int, threshold: float) -> tuple[int, int]:
    """(tables, bits of each): about 64 unrelated vectors share a signature at most."""
    bits = min(30, max(8, math.ceil(math.log2(max(vectors, 1) / 64))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISS) / math.log(1 - meet)), bits


def _signatures(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs << np.arange(bits)).sum(2).astype(np.int32)


def _labels(near: np.ndarray) -> np.ndarray:
    """The smallest index that each row reaches through a symmetric matrix of links."""
    labels = np.arange(len(near))
    while True:
        low = np.where(near, labels, len(near)).min(1)
        new = np.minimum(labels, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(group: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids, links and roots of the vectors of one bucket, or of two of its blocks, that have links."""
    vectors, marks, table = group["vector"], group["marks"], group["table"][0]
    near = vectors @ vectors.T >= threshold
    if group["left"][0] != group["right"][0]:
        near &= group["block"][:, None] != group["block"]
    for earlier in range(table):  # those pairs have met before
        near &= marks[:, earlier, None] != marks[:, earlier]
    np.fill_diagonal(near, False)
    links = near @ group["weight"]
    some = np.flatnonzero(links)
    return group["id"][some], links[some], group["id"][_labels(near)[some]] if len(some) else group["id"][some]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: its id, n_links, component_id (smallest id it reaches) and kept.

    Only vectors with equal labels are compared.  Those without a label, null ones, zero ones and
    those with a null or non-finite component link with nothing and are kept.  Rows count as
    vectors of their own even if they repeat an id.  Needs no group of vectors in one task: a
    bucket with more than ``BLOCK`` vectors is split into blocks, each pair of blocks a task's work.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    # In one bit pattern per value, so that equal vectors group together.
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
    fit = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                                 & (F.abs(x) < F.lit(float("inf"))))
           & F.exists("vector", lambda x: x != 0))
    usable = rows.where(fit & F.col("id").isNotNull())
    distinct = usable.groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")).checkpoint()
    tables, bits = plan_tables(distinct.count(), threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for at in range(0, own.num_rows, BLOCK):
                    part = own.slice(at, BLOCK)
                    flat = part["vector"].flatten().to_numpy().reshape(part.num_rows, size)
                    flat = flat / np.abs(flat).max(1, keepdims=True)
                    flat /= np.linalg.norm(flat, axis=1, keepdims=True)
                    marks = _signatures(flat, tables, bits)
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], part["label"], part["size"], part["weight"],
                         pa.array([v.tobytes() for v in flat]), pa.array(list(marks), pa.list_(pa.int32()))],
                        ["id", "label", "size", "weight", "vector", "marks"])

    label_type = rows.schema["label"].dataType.simpleString()
    signed = distinct.select("id", "label", F.size("vector").alias("size"), "weight", "vector").mapInArrow(
        sign, f"id long, label {label_type}, size int, weight long, vector binary, marks array<int>")
    met = signed.select("*", F.posexplode("marks").alias("table", "signature"))
    bucket = ["label", "size", "table", "signature"]
    split = met.groupBy(bucket).count().where(F.col("count") > BLOCK).select(
        *bucket, F.ceil(F.col("count") / (BLOCK // 2)).cast("int").alias("blocks"))
    met = met.join(split, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other", "blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            """The links in complete buckets."""
            size = batch["size"].to_numpy()
            starts = _starts(batch)
            found = []
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                if b - a > 1:
                    part = batch.slice(a, b - a)
                    group = {c: part[c].to_numpy() for c in ("id", "weight", "table", "block", "left", "right")}
                    group["vector"] = np.frombuffer(b"".join(part["vector"].to_pylist())).reshape(b - a, size[a])
                    group["marks"] = part["marks"].flatten().to_numpy().reshape(b - a, -1)
                    found.append(_compare(group, threshold))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["id", "links", "root"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            joined = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            last = int(_starts(joined)[-1])
            yield from finish(joined.slice(0, last))
            held = [joined.slice(last)]
        for batch in held:
            yield from finish(batch)

    links = met.select("id", "weight", "vector", "marks", "block", *_KEY).repartition(*_KEY).sortWithinPartitions(
        *_KEY).mapInArrow(compare, "id long, links long, root long").checkpoint()
    component = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_vector = distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        component, "id", "left").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias(
            "n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = rows.withColumn("usable", fit & F.col("id").isNotNull()).join(
        of_vector.withColumn("usable", F.lit(True)), ["usable", "label", "vector"], "left")
    component_id = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component_id.alias("component_id"),
                         F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"))


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    """Where a bucket's rows begin in sorted rows."""
    if not batch.num_rows:
        return np.empty(0, np.int64)
    new = np.zeros(batch.num_rows, dtype=bool)
    new[0] = True
    for name in _KEY:
        values = batch[name].dictionary_encode().indices.to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
