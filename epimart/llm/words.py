"""Words of whole texts as 64-bit hashes, computed over Arrow buffers.

A word is a longest run of bytes other than space and the control characters
tab to carriage return.  These separators are single bytes in UTF-8, so words
are found in the encoded text, a block at a time, without making a string per
word.  Equal words have equal hashes everywhere: no seed depends on a process.

``Words`` holds the words of some consecutive texts.  Sequences of words are
hashed from the word hashes (``window_hashes``).  The chance that any two of
10^9 different words, or any two of 10^9 different sequences, share a hash is
about 3 %, so exact operators compare word ids, not sequence hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # of text hashed at once; bounds the memory of a task
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_BASE = 0xD6E8FEB86659FD93
_POWER = _powers(BLOCK_BYTES + 1, _BASE)
_UNPOWER = _powers(BLOCK_BYTES + 1, pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of ``len(first) - 1`` texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray    # the texts' bytes
    starts: np.ndarray  # each word's first byte in data
    ends: np.ndarray    # and the byte after its last
    first: np.ndarray   # each text's first word, and the number of words
    hashes: np.ndarray  # of the words

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        span = data[base:ends[j - 1]]
        if len(span) > BLOCK_BYTES:  # one word longer than a block: in pieces
            h = np.uint64(0)
            for k in range(0, len(span), BLOCK_BYTES):
                part = _BYTE[span[k:k + BLOCK_BYTES]]
                h = mix(np.array([h + (part * _POWER[:len(part)]).sum(dtype=np.uint64)]))[0]
            out[i] = h
        else:
            sums = np.zeros(len(span) + 1, dtype=np.uint64)
            np.cumsum(_BYTE[span] * _POWER[:len(span)], out=sums[1:])
            a, b = starts[i:j] - base, ends[i:j] - base
            out[i:j] = mix((sums[b] - sums[a]) * _UNPOWER[a] + (b - a).astype(np.uint64))
        i = j
    return out


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; a null text has none.  ``lower`` turns A-Z into a-z first."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        none = np.empty(0, dtype=np.int64)
        return Words(np.empty(0, np.uint8), none, none, np.zeros(1, np.int64), none.astype(np.uint64))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0]:offsets[-1]] if body else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~_GAP[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[-1:] = True
    if len(data):
        edge[0] = True
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True  # a text's end ends its last word
    at = np.flatnonzero(edge)
    words = np.flatnonzero(inside[at[:-1]])
    starts, ends = at[words], at[words + 1]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hash_spans(data, starts, ends))


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each sequence of ``k`` consecutive values."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    base = np.uint64(_BASE)
    for i in range(k):
        out *= base
        out += hashes[i:i + n]
    return mix(out)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each sequence of ``lengths`` values from ``starts`` on, in time that no length changes."""
    n = len(hashes)
    power, unpower = (_POWER, _UNPOWER) if n < len(_POWER) else (
        _powers(n + 1, _BASE), _powers(n + 1, pow(_BASE, -1, 1 << 64)))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * power[:n], out=sums[1:])
    return mix((sums[starts + lengths] - sums[starts]) * unpower[starts] + lengths.astype(np.uint64))


def within(first: np.ndarray, k: int) -> np.ndarray:
    """The positions at which a sequence of ``k`` values lies within one text, in order."""
    n = int(first[-1]) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    ok = np.ones(n, dtype=bool)
    for i in range(1, k):  # a window must not hold a later text's first word at offset i
        at = first[1:-1] - i
        ok[at[(at >= 0) & (at < n)]] = False
    return np.flatnonzero(ok)


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; one row at least."""
    for batch in batches:
        column = batch.column(text)
        lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
