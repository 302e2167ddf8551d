"""Removal of passages that an earlier document holds, found with FM-indexes.

A passage is a run of ``k`` or more words.  Each window of ``k`` words has an
anchor, its sequence of a few words with the least hash, so equal windows have
equal anchors.

1. Documents are packed into units of a few megabytes.
2. Anchors that more than one document holds are found by a shuffle of hashes.
3. The text around those anchors, about a fifth of the words in a varied corpus,
   goes to the shard of its anchor.
4. Each shard builds an FM-index of its different pieces and streams the pieces
   through it: backward search tells which windows occur, and the suffix range
   of a window tells the first document that holds it.
5. Units take the answers and cut the words that earlier documents cover.

Units and shards have bounded sizes.  Pieces are sent once per unit, and those of
an anchor that very many units hold are dealt out by window, so neither many
copies nor many variants of one passage fill a single shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from epimart.llm.fm_index import FmIndex
from epimart.llm.words import Words, blocks, mix, span_hashes, window_hashes, within, words_of
from epimart.session import ensure_checkpoint_dir

ANCHOR_WORDS = 5
UNITS_PER_BUCKET = 16
UNITS_PER_SHARD = 6
HOT_UNITS = 1000  # from so many units on, an anchor's pieces are dealt out by window
_LAST = np.iinfo(np.int64).max


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return zstandard.compress(sink.getvalue(), 1)


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(data)).read_next_batch()


def _columns(**arrays: np.ndarray) -> bytes:
    return _packed(pa.RecordBatch.from_arrays([pa.array(a) for a in arrays.values()], list(arrays)))


def _units(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array([unit]), pa.array([_packed(batch)])], ["unit", "docs"])
            unit += 1

    return docs.mapInArrow(run, "unit long, docs binary")


class _Unit:
    """The windows of a unit's documents in runs that share an anchor."""

    def __init__(self, packed: bytes, k: int):
        self.batch = _unpacked(packed)
        self.words: Words = words_of(self.batch["text"])
        ids = self.batch["doc_id"].fill_null(_LAST).to_numpy()  # those without an id come last
        m = min(ANCHOR_WORDS, k)
        grams, at = window_hashes(self.words.hashes, m), within(self.words.first, k)
        if len(at):
            anchor = sliding_window_view(grams, k - m + 1).argmin(1)[at] + at
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            self.starts, self.windows = at[first], np.diff(np.append(first, len(at)))
            self.anchors = grams[anchor[first]]
        else:
            self.starts = self.windows = at
            self.anchors = grams[:0]
        self.docs = np.repeat(ids, np.diff(self.words.first))[self.starts]

    def anchor_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """The different anchors, and which of them several documents hold."""
        order = np.lexsort((self.docs, self.anchors))
        anchors, docs = self.anchors[order], self.docs[order]
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
        last = np.append(first[1:], len(anchors)) - 1
        return anchors[first], docs[first] != docs[last]

    def pieces(self, shared: np.ndarray, hot: np.ndarray, k: int, shards: int):
        """Runs with a shared anchor: start, windows, document, shard, and the number of the equal piece."""
        own = np.isin(self.anchors, shared)
        starts, windows, docs, key = self.starts[own], self.windows[own], self.docs[own], self.anchors[own]
        split = np.isin(key, hot)
        if split.any():
            each = np.where(split, windows, 1)
            offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            starts, docs, split = np.repeat(starts, each) + offset, np.repeat(docs, each), np.repeat(split, each)
            windows, key = np.where(split, 1, np.repeat(windows, each)), np.repeat(key, each)
            key = np.where(split, window_hashes(self.words.hashes, k)[starts], key)
        content = span_hashes(self.words.hashes, starts, windows + k - 1)
        _, chosen, piece = np.unique(content, return_index=True, return_inverse=True)
        return starts, windows, docs, (mix(key) % np.uint64(shards)).astype(np.int64), chosen, piece


def _bucket_rows(unit: int, packed: bytes, k: int, buckets: int) -> pa.RecordBatch:
    anchors, several = _Unit(packed, k).anchor_rows()
    bucket = (mix(anchors + np.uint64(7)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    parts = np.split(order, first[1:]) if len(order) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array([unit] * len(numbers), pa.int64()),
         pa.array([anchors[p].tobytes() for p in parts], pa.binary()),
         pa.array([several[p].tobytes() for p in parts], pa.binary())], ["bucket", "unit", "anchors", "several"])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of each unit's anchors in a bucket, those that more than one document holds."""
    rows = [np.frombuffer(a, np.uint64) for a in table["anchors"].to_pylist()]
    several = np.frombuffer(b"".join(table["several"].to_pylist()), dtype=bool)
    anchors, inverse, units = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = units > 1
    shared[inverse[several]] = True
    out, at = [], 0
    for row in rows:
        own = inverse[at:at + len(row)]
        at += len(row)
        own = own[shared[own]]
        out.append(_columns(anchor=anchors[own], hot=units[own] >= HOT_UNITS))
    return pa.table({"unit": table["unit"], "kind": pa.array([-1] * len(out), pa.int64()), "data": pa.array(out, pa.binary())})


def _sorted_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, dict[int, bytes]]:
    """A unit's shared anchors, the hot ones among them, and the answers of each shard."""
    anchors, hot, answers = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], {}
    for kind, data in zip(table["kind"].to_pylist(), table["data"].to_pylist()):
        if kind < 0:
            part = _unpacked(data)
            own = part["anchor"].to_numpy()
            anchors.append(own)
            hot.append(own[part["hot"].to_numpy(zero_copy_only=False)])
        else:
            answers[kind] = data
    return np.concatenate(anchors), np.concatenate(hot), answers


def _first_documents(table: pa.Table, k: int) -> pa.Table:
    """For each window that a unit sent to a shard, the first document that holds it."""
    parts = [_unpacked(data) for data in table["data"].to_pylist()]
    texts = pa.concat_arrays([p["text"] for p in parts])
    docs = np.concatenate([p["doc"].to_numpy() for p in parts])
    words = words_of(texts)
    sizes = np.diff(words.first)
    _, symbols = np.unique(words.hashes, return_inverse=True)
    # Equal pieces are one text of the index, which belongs to the first document that holds it.
    content = span_hashes(words.hashes, words.first[:-1], sizes)
    _, chosen, piece = np.unique(content, return_index=True, return_inverse=True)
    first = np.full(len(chosen), _LAST)
    np.minimum.at(first, piece, docs)
    size = sizes[chosen] + 1
    ends = np.cumsum(size)
    within_text = np.arange(ends[-1]) - np.repeat(ends - size, size)
    text = np.zeros(ends[-1], dtype=np.int64)
    inside = within_text < np.repeat(size - 1, size)
    text[inside] = symbols[(np.repeat(words.first[chosen], size) + within_text)[inside]] + 1
    index = FmIndex(text, k + 1)
    groups, found = index.windows(text, ends - size, size - k, k)
    holders = np.repeat(first, size)[index.suffixes]
    earliest = np.minimum.reduceat(holders, np.flatnonzero(np.append(True, groups[1:] != groups[:-1])))[found]
    windows = size - k
    answers = np.split(earliest, np.cumsum(windows)[:-1])
    out, at = [], 0
    for part in parts:
        own = piece[at:at + part.num_rows]
        at += part.num_rows
        out.append(_columns(first=np.concatenate([answers[i] for i in own])))
    return pa.table({"unit": table["unit"], "kind": table["shard"], "data": pa.array(out, pa.binary())})


def _cut(unit: _Unit, table: pa.Table, k: int, shards: int) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Each text without the words that earlier documents cover, its words, and those removed."""
    shared, hot, answers = _sorted_rows(table)
    starts, windows, docs, shard, chosen, piece = unit.pieces(shared, hot, k, shards)
    words, n = unit.words, len(unit.words.hashes)
    covered = np.zeros(n + 1, dtype=np.int64)
    if len(chosen):
        order = np.argsort(shard[chosen], kind="stable")  # as the pieces were sent
        first = np.concatenate([_unpacked(answers[s])["first"].to_numpy() for s in np.unique(shard[chosen])])
        at = np.empty(len(chosen), dtype=np.int64)
        at[order] = np.cumsum(windows[chosen[order]]) - windows[chosen[order]]
        offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier = first[np.repeat(at[piece], windows) + offset] < np.repeat(docs, windows)
        begin = (np.repeat(starts, windows) + offset)[earlier]
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + k, -1)
    gone = np.cumsum(covered[:-1]) > 0
    removed = np.append(0, np.cumsum(gone))[words.first]
    texts = unit.batch["text"].to_pylist()
    for i in np.flatnonzero(np.diff(removed)):
        a, b = words.first[i], words.first[i + 1]
        data, kept = words.data, []
        change = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8)))
        for x, y in zip(change[::2] + a, change[1::2] + a):  # runs of kept words with the space between them
            kept.append(data[words.starts[x]:words.ends[y - 1]].tobytes())
        texts[i] = b" ".join(kept).decode()
    return texts, np.diff(words.first), np.diff(removed)


def remove_repeated_passages(docs: DataFrame, k: int = 50) -> DataFrame:
    """``docs`` with ``text`` cut, and n_words and n_removed.

    A word goes if it lies in a window of ``k`` words that also stands in a document with a smaller
    doc_id; windows are judged on the input.  Words are what white space (space, tab to carriage
    return) parts.  Null texts stay null, texts without repeats stay as they are.  Rows that share
    a doc_id are one document, and those without one come after all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    units = _units(docs).checkpoint()
    count = units.count()
    buckets, shards = -(-count // UNITS_PER_BUCKET) or 1, -(-count // UNITS_PER_SHARD) or 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, packed in zip(batch["unit"].to_pylist(), batch["docs"].to_pylist()):
                yield _bucket_rows(unit, packed, k, buckets)

    answer = "unit long, kind long, data binary"
    shared = units.mapInArrow(anchors, "bucket long, unit long, anchors binary, several binary").groupBy(
        "bucket").applyInArrow(_shared_anchors, answer).checkpoint()

    def pieces(own: pa.Table, found: pa.Table) -> pa.Table:
        unit = _Unit(own["docs"][0].as_py(), k)
        anchors, hot, _ = _sorted_rows(found)
        starts, windows, docs, shard, chosen, piece = unit.pieces(anchors, hot, k, shards)
        first = np.full(len(chosen), _LAST)
        np.minimum.at(first, piece, docs)
        words, rows = unit.words, []
        for s in np.unique(shard[chosen]):
            those = np.flatnonzero(shard[chosen] == s)
            a = words.starts[starts[chosen[those]]]
            b = words.ends[starts[chosen[those]] + windows[chosen[those]] + k - 2]
            texts = pa.array([words.data[x:y].tobytes() for x, y in zip(a, b)], pa.binary()).cast(pa.string())
            rows.append((s, _packed(pa.RecordBatch.from_arrays([texts, pa.array(first[those])], ["text", "doc"]))))
        return pa.table({"shard": pa.array([r[0] for r in rows], pa.int64()),
                         "unit": pa.array([own["unit"][0].as_py()] * len(rows), pa.int64()),
                         "data": pa.array([r[1] for r in rows], pa.binary())})

    by_unit = units.groupBy("unit")
    sent = by_unit.cogroup(shared.groupBy("unit")).applyInArrow(pieces, "shard long, unit long, data binary")
    answers = sent.groupBy("shard").applyInArrow(lambda table: _first_documents(table, k), answer)

    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        unit = _Unit(own["docs"][0].as_py(), k)
        texts, n_words, n_removed = _cut(unit, found, k, shards)
        made = {"text": pa.array(texts, pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}
        return pa.table({f.name: made[f.name] if f.name in made else unit.batch[f.name] for f in schema})

    return by_unit.cogroup(shared.unionAll(answers).groupBy("unit")).applyInArrow(cut, schema)
