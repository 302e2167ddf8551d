"""Byte-level BPE ids of whole texts.

``ByteEncoder`` gives the ids that the tokenizers library gives for a byte-level
BPE file (without added special tokens).  The pattern that splits a text into
words never joins what stands before a single space with what stands after it,
so each space-separated piece is encoded once and looked up afterwards.
"""

from __future__ import annotations

import functools
import json
import re
import struct

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split of byte-level BPE files that have no pattern of their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_KEPT = 1_000_000  # about 200 MB


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Pieces(dict):
    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        out = self[piece] = self._encode(" " + piece)
        return out


class ByteEncoder:
    """``encode(text)``: the ids as little-endian unsigned 32-bit integers."""

    #: a space before white space or the end: there a piece's ids depend on its neighbours
    _JOINED = re.compile(r" (?=\s|$)")
    #: letters up to Latin Extended-B, whose classes all Unicode versions share
    _PLAIN = re.compile(r"[\x00-ɏ]*")

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._pieces = _Pieces(self._piece)

    def _piece(self, text: str) -> bytes:
        if self._PLAIN.fullmatch(text):
            ids = self._fast.encode(text, allowed_special="all") if "<|" in text else self._fast.encode_ordinary(text)
            return struct.pack(f"<{len(ids)}I", *ids)
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self._JOINED.search(text):
            return self._whole(text)
        if len(self._pieces) > PIECES_KEPT:
            self._pieces.clear()
        first, *rest = text.split(" ")
        return (self._piece(first) if first else b"") + b"".join(map(self._pieces.__getitem__, rest))

    def decode(self, ids: list[int]) -> str:
        return self._library.decode(ids, skip_special_tokens=False)


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each file and Python process."""
    return ByteEncoder(path)
