"""Near-duplicate texts by the Jaccard similarity of their word n-grams, exactly.

Two sets with similarity t or more differ in few shingles, so under any global
order of shingles their first few, the prefixes, have one in common.  Orders that
begin with rare shingles leave unrelated texts nothing in common.  The join asks
for a shared prefix shingle under several such orders: texts that meet under the
first order form groups, the next order splits these groups, and only what is
still together is compared, set by set.

* Long texts enter the filter with a fixed part of all possible shingles
  (``filter_share``), which holds more of them than a prefix needs.  The few texts of
  which it holds too few meet with all of their shingles, so no link is lost.
* Equal sets are compared once.  Groups of any size are compared in blocks, and
  links leave a block as a forest, so no group makes a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.components import connected_components
from epimart.llm.words import blocks, mix, window_hashes, words_of
from epimart.session import ensure_checkpoint_dir

SHORT = 160  # shingles; shorter texts enter the filter with all of theirs
ORDERS = 2
BLOCK = 512  # sets compared at once


def filter_share(percent: int) -> float:
    """The part of all shingles in the filter: the differences that links allow, and four standard
    deviations of how many shingles of a text with ``SHORT`` of them happen to be in it."""
    return min(1.0, (100 - percent) / 100 + 0.16)


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Each text's distinct k-word shingles as sorted hashes; A-Z count as a-z.

    A text of fewer words has one shingle, all of them; one without words has none.
    """
    words = words_of(texts, lower=True)
    grams, out = window_hashes(words.hashes, k), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= k:
            out.append(np.unique(grams[a:b - k + 1]))
        else:  # its length is part of a shorter sequence's hash
            out.append(window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a) if b > a else grams[:0])
    return out


def _rows(docs: DataFrame, make, schema: str, k: int) -> DataFrame:
    """Rows that ``make`` derives from (doc_ids, sets) of some texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield make(batch, shingle_sets(batch["text"], k))

    return docs.mapInArrow(run, schema)


def _prefix_tokens(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(token, doc_id, n, m): a text's shingles in the filter; n: all it has, m: those in this filter.

    Two sets that link share a shingle of each filter that holds more of one of them than may differ.
    """
    limit = np.uint64(int(filter_share(percent) * (2 ** 64 - 1)))

    def make(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens, owners, n, m = [], [], [], []
        for i, s in enumerate(sets):
            # Two sets that link are both short enough for the first filter or long enough for the second.
            if 0 < len(s) <= SHORT * 100 / percent:
                tokens.append(s)
                owners.append(i)
            if len(s) >= SHORT:
                part = s[s <= limit]
                tokens.append(mix(part + np.uint64(1)))
                owners.append(i)
                if len(part) <= len(s) * (100 - percent) // 100:  # a link to another such set may need the rest
                    tokens.append(mix(s + np.uint64(2)))
                    owners.append(i)
        counts = np.array([len(t) for t in tokens], dtype=np.int64)
        sizes = np.array([len(sets[i]) for i in owners], dtype=np.int32)
        doc_ids = batch["doc_id"].to_numpy()[owners] if owners else np.empty(0, np.int64)
        token = np.concatenate(tokens).view(np.int64) if tokens else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(token), pa.array(np.repeat(doc_ids, counts)), pa.array(np.repeat(sizes, counts)),
             pa.array(np.repeat(counts.astype(np.int32), counts))], ["token", "doc_id", "n", "m"])

    return _rows(docs, make, "token long, doc_id long, n int, m int", k)


def candidate_groups(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(doc_id, candidates): texts that link are in one group; those that cannot link have no row.

    Needs ``doc_id`` (long, not null) and ``text``.
    """
    tokens = _prefix_tokens(docs, k, percent)
    common = tokens.groupBy("token").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("df")).where(
        "low < high").select("token", "df")
    differ = F.floor(F.col("n") * (100 - percent) / 100).cast("int")  # of n shingles, at most, in a link
    shared = tokens.join(common, "token").groupBy("doc_id", "n", "m").agg(
        F.collect_list(F.struct("df", "token")).alias("shared"))  # of one text
    # Shingles of one text alone come first in each order; what they leave of the prefix can be shared.
    shared = shared.withColumn("left", differ + 1 - (F.col("m") - F.size("shared"))).where("left > 0").checkpoint()
    groups = shared.select("doc_id", F.lit(0).cast("long").alias("candidates")).distinct()
    for order in range(ORDERS):
        # The first order is by frequency; later ones mix shingles of similar frequency anew.
        ranked = F.array_sort(F.transform("shared", lambda s: F.struct(
            (F.floor(F.log2(s["df"]) / 2) if order else s["df"]).alias("class"),
            F.xxhash64(F.lit(order), s["token"]).alias("rank"), s["token"].alias("token"))))
        prefix = shared.select("doc_id", F.explode(F.slice(ranked, F.lit(1), F.col("left"))["token"]).alias("token"))
        prefix = prefix.join(groups, "doc_id")
        first = prefix.groupBy("candidates", "token").agg(F.min("doc_id").alias("first"))
        edges = prefix.join(first, ["candidates", "token"]).where("doc_id > first").select(
            F.col("doc_id").alias("a"), F.col("first").alias("b"))
        group = connected_components(edges)
        groups = group.select(F.col("id").alias("doc_id"), F.col("component").alias("candidates")).unionAll(
            group.select("component", "component").distinct())
    return groups


def _links(sets: list[np.ndarray], side: np.ndarray, both: bool, percent: int) -> np.ndarray:
    """Which sets link, as a matrix; with ``both``, only sets of different sides."""
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    rows = np.repeat(np.arange(n), sizes)
    use = counts[inverse] > 1
    rows, columns = rows[use], column[inverse[use]]
    common = np.zeros((n, n), dtype=np.float32)  # whole numbers below 2^24 are exact
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    step = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, step):
        a, b = np.searchsorted(columns, [start, start + step])
        has = np.zeros((n, step), dtype=np.float32)
        has[rows[a:b], columns[a:b] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    if both:
        near &= side[:, None] != side
    return near


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the matrix connects: each row and the least row it reaches."""
    labels = np.arange(len(near))
    while True:
        low = np.minimum(labels, np.where(near, labels, len(near)).min(1))
        low = low[low]
        if (low == labels).all():
            moved = np.flatnonzero(labels != np.arange(len(near)))
            return moved, labels[moved]
        labels = low


def jaccard_links(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(a, b): pairs of doc_ids that connect exactly the texts whose links connect them."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = candidate_groups(docs, k, percent)

    def make(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch["candidates"], batch["doc_id"], pa.array([s.tobytes() for s in sets])],
            ["candidates", "doc_id", "shingles"])

    sets = _rows(docs.join(groups, "doc_id").select("candidates", "doc_id", "text"), make,
                 "candidates long, doc_id long, shingles binary", k).withColumn("same", F.sha2("shingles", 256))
    sets = sets.checkpoint()
    first = sets.groupBy("candidates", "same").agg(F.min("doc_id").alias("first"))
    equal = sets.join(first, ["candidates", "same"]).select("candidates", "doc_id", "first", "shingles")
    copies = equal.where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    single = equal.where("doc_id = first").select("candidates", "doc_id", "shingles")
    parts = single.groupBy("candidates").count().where("count > 1").select(
        "candidates", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    dealt = single.join(parts, "candidates").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "candidates", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
        "part", "doc_id", "shingles")
    key = ["candidates", "left", "right"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[tuple]) -> pa.RecordBatch:
            ids, side = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
            near = _links([np.frombuffer(r[3], np.uint64) for r in rows], side, rows[0][0][1] != rows[0][0][2], percent)
            a, b = _forest(near)
            return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

        held: list[tuple] = []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("candidates", "left", "right", "doc_id", "part", "shingles")]
            for c, left, right, doc_id, part, shingles in zip(*columns):
                if held and held[0][0] != (c, left, right):
                    if len(held) > 1:
                        yield links(held)
                    held = []
                held.append(((c, left, right), doc_id, part, shingles))
        if len(held) > 1:
            yield links(held)

    near = dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long")
    return near.unionAll(copies)


def near_duplicate_texts(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: component_id is the least doc_id that links reach.

    Texts link when 100 * |intersection| >= ``percent`` * |union| of their distinct ``k``-word
    shingles.  Null and empty texts link with nothing.  Rows without a doc_id have no component_id;
    rows that share one are one text as far as links go.
    """
    component = connected_components(jaccard_links(docs, k, percent))

    def make(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "n_shingles"])

    sizes = _rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                  "doc_id long, n_shingles long", k)
    return sizes.join(component, sizes["doc_id"] == component["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
