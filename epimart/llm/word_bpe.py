"""BPE with word ends: encoding by a segment tree over adjacent pair ranks, and decoding.

Each word's symbols are the leaves of a segment tree; leaf i holds the merge rank
of symbol i and its right neighbour, with i as the tie-breaker.  The root yields
the leftmost pair of lowest rank.  After a merge three leaves change, each with
one path to the root, until no pair can merge.  The trees of many words lie side
by side in one array, so each step works on all unfinished words at once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epimart.llm.byte_tokens import byte_characters
from epimart.llm.words import blocks

CHUNKS_KEPT = 400_000
_NONE = np.iinfo(np.int64).max


class WordBpe:
    """Encodes and decodes like the tokenizers library with the same file.

    Normalising and splitting are the library's own; merging and decoding are done here.
    """

    #: the white space that the file's normaliser turns into one space
    _SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
    #: what str.split() takes for white space besides
    _CONTROL = re.compile("[\x1c-\x1f]")
    #: letters up to Latin Extended-B, whose classes all Unicode versions share
    _PLAIN = re.compile("[\x00-\u024f]*")
    _WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._token = {i: t for t, i in (vocab | self._special).items()}
        self._decimal = {i: str(i) for i in self._token}
        characters = byte_characters()
        self._byte, self._last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for character, byte in characters.items():
            self._byte[byte], self._last[byte] = vocab[character], vocab[character + end]
        pairs = np.array([(vocab[a] << 32 | vocab[b], rank, vocab[a + b])
                          for rank, (a, b) in enumerate(spec["model"]["merges"])], dtype=np.int64)
        self._pairs, self._ranks, self._merged = pairs[pairs[:, 0].argsort()].T.copy()
        self._to_byte = characters
        self._chunks: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands in the merge table, and whether it is there."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return at, self._pairs[at] == pair

    def _keys(self, left, right, position, size):
        at, found = self._look_up(left, right)
        return np.where(found, self._ranks[at] * size + position, _NONE)

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each word, given by its bytes."""
        out: list[tuple[int, ...]] = [()] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if word:
                by_size.setdefault(1 << max(1, (len(word) - 1).bit_length()), []).append(i)
        for size, which in by_size.items():
            step = max(1, (1 << 18) // size)
            for at in range(0, len(which), step):
                part = which[at:at + step]
                for i, ids in zip(part, self._merge_alike([words[i] for i in part], size)):
                    out[i] = ids
        return out

    def _merge_alike(self, words: list[bytes], size: int) -> Iterator[tuple[int, ...]]:
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(n, size)
        symbols = self._byte[data]
        symbols[np.arange(n), lengths - 1] = self._last[data[np.arange(n), lengths - 1]]
        places = np.arange(size)
        after, before = np.tile(places + 1, (n, 1)), np.tile(places - 1, (n, 1))
        tree = np.full((n, 2 * size), _NONE)
        keys = self._keys(symbols[:, :-1], symbols[:, 1:], places[:-1], size)
        tree[:, size:-1] = np.where(places[1:] < lengths[:, None], keys, _NONE)
        level = size
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level = half
        alive = places < lengths[:, None]

        def put(rows: np.ndarray, leaf: np.ndarray, keys: np.ndarray) -> None:
            node = leaf + size
            tree[rows, node] = keys
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            i = tree[rows, 1] % size
            j = after[rows, i]
            at, _ = self._look_up(symbols[rows, i], symbols[rows, j])
            symbols[rows, i] = self._merged[at]
            alive[rows, j] = False
            k = after[rows, j]
            after[rows, i] = k
            inner = k < lengths[rows]
            before[rows[inner], k[inner]] = i[inner]
            put(rows, j, np.full(len(rows), _NONE))
            following = symbols[rows, np.minimum(k, size - 1)]
            put(rows, i, np.where(inner, self._keys(symbols[rows, i], following, i, size), _NONE))
            h = before[rows, i]
            some = h >= 0
            own, h = rows[some], h[some]
            put(own, h, self._keys(symbols[own, h], symbols[own, i[some]], h, size))
            rows = rows[tree[rows, 1] < _NONE]
        ends = np.cumsum(alive.sum(1)).tolist()
        ids, start = symbols[alive].tolist(), 0
        for end in ends:
            yield tuple(ids[start:end])
            start = end

    def _split(self, texts: list[str]) -> list[list[str]]:
        """The words of each text: normalised, and cut where the file's pattern cuts."""
        out: list[list[str]] = [[] for _ in texts]
        odd = []
        for i, text in enumerate(texts):
            if self._PLAIN.fullmatch(text):  # composed already: only the case changes
                out[i] = self._WORD.findall(text.lower())
            else:
                odd.append(i)
        if odd:  # no word spans a space, so one call handles all of them
            line = self._normalizer.normalize_str(" ".join(texts[i] for i in odd))
            starts = np.cumsum([0] + [len(t) + 1 for t in line.split(" ")])
            pieces = self._splitter.pre_tokenize_str(line)
            owners = np.searchsorted(starts, [at for _, (at, _) in pieces], side="right") - 1
            for owner, (piece, _) in zip(owners.tolist(), pieces):
                out[odd[owner]].append(bytes(map(self._to_byte.__getitem__, piece)).decode())
        return out

    def _learn(self, chunks: Iterable[str]) -> None:
        """Encodes chunks without white space, all at once, for later look-ups."""
        chunks = [c for c in chunks if c]
        special = [c for c in chunks if self._cut and self._cut.search(c)]
        plain = chunks if not special else list(set(chunks).difference(special))
        split = self._split(plain)
        new = list(set(chain.from_iterable(split)) - self._words.keys())
        self._words.update(zip(new, self.merge([w.encode() for w in new])))
        for chunk, own in zip(plain, split):
            self._chunks[chunk] = (self._words[own[0]] if len(own) == 1
                                   else tuple(chain.from_iterable(map(self._words.__getitem__, own))))
        if special:
            parts = {c: [x for x in self._cut.split(c) if x] for c in special}
            self._learn(set(chain.from_iterable(parts.values())) - self._special.keys() - self._chunks.keys())
            for chunk, own in parts.items():
                self._chunks[chunk] = tuple(chain.from_iterable(
                    (self._special[x],) if x in self._special else self._chunks[x] for x in own))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        split = [t.split() if t.isascii() and not self._CONTROL.search(t) else self._SPACE.split(t) for t in texts]
        if len(self._chunks) > CHUNKS_KEPT:
            self._chunks.clear()
            self._words.clear()
        self._chunks[""] = ()
        self._learn(set(chain.from_iterable(split)) - self._chunks.keys())
        return [list(chain.from_iterable(map(self._chunks.__getitem__, own))) for own in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens with a space between, as the library joins them for a file without a decoder."""
        return " ".join(map(self._token.__getitem__, ids))

    def digits(self, ids: Iterable[int]) -> str:
        """The ids in decimal with a space between."""
        return " ".join(map(self._decimal.__getitem__, ids))


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """One encoder for each file and Python process."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (array<int>) of every whole text; a null text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            ids = word_bpe(tokenizer).encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the decimal ids and of the decoded text.

    A fingerprint of what a tokenizer makes of a corpus, to compare two versions of it.
    A null text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in blocks(batches, "text"):
            ids = bpe.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array(digest(bpe.digits(i)) for i in ids),
                 pa.array(digest(bpe.decode(i)) for i in ids)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
