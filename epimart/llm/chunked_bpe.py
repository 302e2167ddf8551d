"""Byte-level BPE of whole texts from a file of ranks, with long texts encoded in chunks.

A byte-level tokenizer splits a text by a pattern and encodes each match on its own.  A
text longer than a chunk is split in parallel: chunks overlap, each is split from its own
start, and neighbours are stitched where both have a boundary at the same place.  What
follows such a place no longer depends on what stands before it, so the parts between
these places are encoded apart and give the ids of the whole text.  Where a match is so
long that two chunks share no boundary, they stay one part.

Parts are known by a digest of their text, so a text that many rows share is encoded once,
and a recomputed task makes the same parts again.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.byte_tokens import SPLIT

CHUNK = 1 << 15    # characters that a chunk adds to those before it
OVERLAP = 1 << 10  # characters of the next chunk that it sees as well
PIECES_KEPT = 500_000


class _Classes(dict):
    """Stands in for characters by one of their class, as the library's pattern sees them.

    Unicode versions differ in the letters and numbers they know.  Asked for a character, the
    library joins it to a letter, a number or a sign before it only if both match together.
    """

    def __init__(self):
        super().__init__()
        ranks = {bytes([b]): b for b in range(256)}
        for i, first in enumerate(b"a1!", 1):
            ranks |= {bytes([first, b]): 256 * i + b for b in range(256)}
        self._library = tiktoken.Encoding("classes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, code: int) -> str:
        joined = (c for c in "a1!" if self._library.encode_ordinary(c + chr(code))[0] >= 256)
        out = self[code] = next(joined, "\n")
        return out


class ChunkedBpe:
    """``split``, ``encode`` and ``decode`` for one file of base64 tokens and their ranks."""

    #: letters up to Latin Extended-B, whose classes all Unicode versions share
    _PLAIN = regex.compile(r"[\x00-\x1b\x20-ɏ]*")
    _MATCH = regex.compile(SPLIT)
    #: no match goes on from a letter to anything else
    _LETTERS_END = regex.compile(r"\p{L}(?!\p{L})")

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._classes = _Classes()
        self._pieces: dict[str, bytes] = {}

    def _folded(self, text: str) -> str:
        """A text of equal length in which the pattern's matches end at the same places."""
        if self._PLAIN.fullmatch(text):
            return text
        return "".join(c if c < "\x1c" or " " <= c < "\x80" else self._classes[ord(c)] for c in text)

    def split(self, text: str) -> list[int]:
        """Where the pattern's matches end."""
        return [m.end() for m in self._MATCH.finditer(self._folded(text))]

    def _piece(self, piece: str) -> bytes:
        out = np.array(self._library.encode_ordinary(piece), dtype="<u4").tobytes()
        if len(self._pieces) >= PIECES_KEPT:
            self._pieces.clear()
        if len(piece) < 50:
            self._pieces[piece] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._PLAIN.fullmatch(text):
            pieces = self._MATCH.findall(text)
        else:
            ends = self.split(text)
            pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
        known = self._pieces
        return b"".join([known.get(p) or self._piece(p) for p in pieces])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))

    def sure_from(self, text: str) -> int:
        """A place from which on all boundaries hold, whatever stands before the text."""
        found = self._LETTERS_END.search(self._folded(text))
        return found.end() if found else len(text) + 1


@functools.cache
def chunked_bpe(path: str) -> ChunkedBpe:
    """One encoder for each file and Python process."""
    return ChunkedBpe(path)


def chunk_edges(bpe: ChunkedBpe, text: str, is_first: bool, chunk: int, overlap: int) -> tuple[list[int], list[int]]:
    """The boundaries that a chunk finds in its first and its last ``overlap`` characters.

    Both count from the beginning of the overlap.  The last match may go on beyond the chunk, so
    its end is none.  Those at the end are given only if they hold whatever stood before.  After
    white space there is none either: how it splits depends on what follows.
    """
    ends = [e for e in bpe.split(text)[:-1] if not text[e - 1].isspace()]
    low = 0 if is_first else bpe.sure_from(text)
    return [e for e in ends if e < overlap], [e - chunk for e in ends if e >= max(chunk, low)]


def part_starts(texts: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(digest, starts): where the parts of each text begin that can be encoded apart.

    ``texts`` has a row for each digest, and the text.
    """
    length = F.length("text")
    chunks = texts.select("digest", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor((length - 1) / chunk).cast("int")),
        lambda i: F.substring(F.col("text"), i * chunk + 1, F.lit(chunk + overlap)))).alias("chunk", "text"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = chunked_bpe(tokenizer)
        for batch in batches:
            both = [chunk_edges(bpe, text, number == 0, chunk, overlap)
                    for number, text in zip(batch["chunk"].to_pylist(), batch["text"].to_pylist())]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], batch["chunk"], *(pa.array(side, kind) for side in zip(*both))] if both else
                [batch["digest"], batch["chunk"], pa.array([], kind), pa.array([], kind)],
                ["digest", "chunk", "head", "tail"])

    found = chunks.repartition("digest", "chunk").mapInArrow(
        edges, "digest string, chunk int, head array<int>, tail array<int>")
    before = F.lag("tail").over(Window.partitionBy("digest").orderBy("chunk"))
    shared = F.array_min(F.array_intersect("head", before))
    return found.withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(shared + F.col("chunk") * chunk)).groupBy(
        "digest").agg(F.sort_array(F.collect_set("start")).alias("starts"))  # no nulls: those chunks start no part


def encode_long_texts(texts: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(digest, part, ids): the ids of each text's parts, as little-endian unsigned 32-bit integers.

    ``texts`` has a row for each digest, and the text; no text may be null.
    """
    starts = part_starts(texts, tokenizer, chunk, overlap)
    end = F.coalesce(F.try_element_at("starts", F.col("part") + 2), F.length("text") + 1)
    parts = texts.join(starts, "digest").select("digest", "text", "starts", F.posexplode("starts").alias("part", "start"))
    parts = parts.select("digest", "part", F.substring(F.col("text"), F.col("start") + 1, end - F.col("start")).alias("text"))
    return parts.repartition("digest", "part").mapInArrow(
        lambda batches: _encoded(batches, tokenizer), "digest string, part int, ids binary")


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """The columns of each batch but its text, and the text's ids."""
    bpe = chunked_bpe(tokenizer)
    for batch in batches:
        ids = pa.array([bpe.encode(text or "") for text in batch["text"].to_pylist()], pa.binary())
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rest.columns, ids], [*rest.schema.names, "ids"])


class _Digests:
    """Token count and digests of ids that come in parts."""

    def __init__(self, bpe: ChunkedBpe):
        self._decode, self._n, self._ids, self._bytes = bpe.decode, 0, hashlib.sha256(), hashlib.sha256()

    def add(self, ids: bytes) -> None:
        if ids:
            numbers = np.frombuffer(ids, "<u4")
            self._ids.update((("," if self._n else "") + ",".join(map(str, numbers.tolist()))).encode())
            self._bytes.update(self._decode(numbers))
            self._n += len(numbers)

    def row(self) -> tuple[int, str, str]:
        return self._n, self._ids.hexdigest(), self._bytes.hexdigest()


def _digest_batch(keys: pa.Array, name: str, rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
    return pa.RecordBatch.from_arrays([keys, *columns], [name, "n_tokens", "ids_sha256", "decoded_sha256"])


def chunked_encoding_digests(docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs``.

    The digests are those of the decimal ids joined by commas and of the decoded bytes, in lower-case
    hex.  A null text counts as an empty one; repeated rows and ids keep a row each.
    """
    digests = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk

    def at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = chunked_bpe(tokenizer)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                digest = _Digests(bpe)
                digest.add(bpe.encode(text))
                rows.append(digest.row())
            yield _digest_batch(batch["doc_id"], "doc_id", rows)

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, key, digest = chunked_bpe(tokenizer), None, None
        for batch in batches:
            keys, rows = [], []
            for text, ids in zip(batch["digest"].to_pylist(), batch["ids"].to_pylist()):
                if text != key:
                    if digest:
                        keys.append(key)
                        rows.append(digest.row())
                    key, digest = text, _Digests(bpe)
                digest.add(ids)
            yield _digest_batch(pa.array(keys, pa.string()), "digest", rows)
        if digest:
            yield _digest_batch(pa.array([key]), "digest", [digest.row()])

    short = docs.where(~is_long).mapInArrow(at_once, f"doc_id long, {digests}")
    rows = docs.where(is_long).select("doc_id", F.sha2("text", 256).alias("digest"), "text")
    texts = rows.groupBy("digest").agg(F.first("text").alias("text"))  # equal digests, equal texts
    parts = encode_long_texts(texts, tokenizer, chunk, overlap)
    whole = parts.repartition("digest").sortWithinPartitions("digest", "part").mapInArrow(in_parts, f"digest string, {digests}")
    return short.unionByName(rows.select("doc_id", "digest").join(whole, "digest").drop("digest"))
