"""Best-fit packing of documents into training sequences.

``token_pieces`` encodes documents and cuts only those longer than a sequence.
``pack`` places the pieces: longest first, each into the open sequence with the
least room that still holds it.  A segment tree over the possible remaining
capacities finds that sequence in logarithmic time.  Pieces are dealt evenly to
shards of bounded size that pack on their own; a shard leaves about one sequence
partly filled, so what sharding costs is about one part in its sequence count.
``sequence_ids`` writes out the packed token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.byte_tokens import byte_encoder
from epimart.llm.words import blocks
from epimart.session import ensure_checkpoint_dir

PIECES_PER_SHARD = 200_000


class CapacityTree:
    """Open sequences by remaining capacity; ``tightest(n)`` finds the least capacity >= n."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, room: int) -> int:
        self._change(room, -1)
        return self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        i = room + self.size
        while i:
            self.count[i] += by
            i >>= 1

    def tightest(self, n: int) -> int | None:
        i = n + self.size
        if self.count[i]:
            return n
        while i > 1:  # up to the first subtree on the right that has an open sequence
            if not i & 1 and self.count[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.count[2 * i] else 2 * i + 1
                return i - self.size
            i >>= 1
        return None


def best_fit(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length, taken in the order given (longest first packs best)."""
    tree, sequences, offsets, used = CapacityTree(capacity), [], [], 0
    for n in lengths:
        room = tree.tightest(n)
        if room is None:
            room, sequence, used = capacity, used, used + 1
        else:
            sequence = tree.take(room)
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > n:
            tree.add(room - n, sequence)
    return sequences, offsets


def _cuts(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; the first takes what does not fill a whole sequence."""
    first = total % capacity or min(total, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, total, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and with ``with_ids`` its ids.

    A document is its ids (a null text: none) and then ``end_id``.  Repeated rows are packed as
    often as they come.  ``tokenizer``: path of a byte-level BPE file that every executor has.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    if with_ids:
        names, types = [*names, "ids"], [*types, pa.list_(pa.int32())]
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in blocks(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(text or "") + end
                for piece, (start, length) in enumerate(_cuts(len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own))
                                + ((np.frombuffer(own, dtype="<i4"),) if with_ids else ()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_shard: int = PIECES_PER_SHARD) -> DataFrame:
    """``pieces`` with sequence_id and offset: each sequence is filled from 0 without gaps.

    Only the columns of ``pieces`` (with a ``length`` from 1 to ``capacity``) are moved.  An
    empty table gives an empty table.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()  # encoded once: for the count and for the packing
    shards = max(1, -(-pieces.count() // pieces_per_shard))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table).sort_by([("length", "descending")])
        sequences, offsets = best_fit(table["length"].to_pylist(), capacity)
        shard = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(np.array(sequences, dtype=np.int64) + shard))
        yield from table.append_column("offset", pa.array(offsets, pa.int64())).to_batches(10_000)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(shards).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequence_ids(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The packed training sequences: sequence_id, ids, and doc_ids in the order of their pieces."""
    placed = pack(token_pieces(docs, tokenizer, capacity, end_id, with_ids=True), capacity)
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))  # bounded by the capacity
    return placed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id", F.flatten("inside.ids").alias("ids"), F.col("inside.doc_id").alias("doc_ids"))
