"""Shares of kinds of characters in whole texts, counted over Arrow buffers."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from epimart.llm.words import blocks, mix, words_of

#: Each kind's share of a text's characters is a statistic.
KINDS = {
    "upper": string.ascii_uppercase,
    "digits": string.digits,
    "marks": ".,;:",
    "loud_marks": "!?",
    "symbols": "#*$%&|<>@^~=+_\\/{}[]",
    "spaces": " \t",
    "lines": "\n",
}
NAMES = [*KINDS, "log_chars", "word_length", "different_words"]
_IS = np.zeros((len(KINDS) + 1, 256), dtype=np.uint8)
for _row, _characters in zip(_IS, KINDS.values()):
    _row[list(_characters.encode())] = 1
_IS[-1] = 1
_IS[-1, 0x80:0xC0] = 0  # all characters: bytes that continue one do not count


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``NAMES`` for each text; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.empty(0, np.uint8)
    counts = np.zeros((len(texts), len(_IS)))
    some = np.flatnonzero(np.diff(offsets))  # reduceat has no empty ranges
    if len(some):
        for i, kind in enumerate(_IS):
            counts[some, i] = np.add.reduceat(kind[data], offsets[some] - offsets[0], dtype=np.int64)
    chars = np.maximum(counts[:, -1:], 1)
    gaps = counts[:, [len(KINDS) - 2, len(KINDS) - 1]].sum(1)
    words = words_of(texts)
    owner = words.text_of_word()
    _, first = np.unique(mix(words.hashes + owner.astype(np.uint64)), return_index=True)
    different = np.bincount(owner[first], minlength=len(texts)) / np.maximum(np.diff(words.first), 1)
    return np.column_stack([counts[:, :-1] / chars, np.log1p(counts[:, -1]), (counts[:, -1] - gaps) / (gaps + 1),
                            different])


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct of the statistics of ``text`` in the new column ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            columns = [pa.array(c) for c in statistics(batch["text"]).T]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(columns, NAMES)],
                                             [*batch.schema.names, name])

    own = StructType([StructField(n, DoubleType()) for n in NAMES])
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, own)]))
