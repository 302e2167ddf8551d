"""Chunked encoding against the library, on texts whose chunks cut words, signs and white space."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from epimart.llm.byte_tokens import SPLIT
from epimart.llm.chunked_bpe import chunked_bpe, chunked_encoding_digests, encode_long_texts

PIECES = ["a", "b", "é", " ", " ", "\n", "\t", "1", "½", "日", "!", "'", "s", "ll", "😀", "\x1c", "\x85", "\xa0",
          "՘", "́", ".", "　", "İ", "the", " of"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as file:
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    r = random.Random(7)
    odd = ["".join(r.choices(PIECES, k=r.randrange(300))) for _ in range(150)]
    runs = ["x" * 400 + " y " + "z" * 100, "\n" * 300 + "a", " " * 250, "!" * 130 + "a" * 70, "don't " * 60, "日本。" * 80]
    return [None, "", "a", *odd, *runs, odd[0], runs[0], runs[0]]


def test_chunks_give_the_ids_of_whole_texts(spark, ranks, library, texts):
    rows = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").withColumn(
        "digest", F.lit("clashes"))
    found = {r.doc_id: r for r in chunked_encoding_digests(rows, ranks, chunk=40, overlap=12).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids), repr(text)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_parts_split_long_texts_and_decode(spark, ranks, texts):
    long = {str(i): t for i, t in enumerate(texts) if t}
    parts = encode_long_texts(spark.createDataFrame(list(long.items()), "digest string, text string"), ranks, 40, 12).collect()
    assert len(parts) > 3 * len(long)  # texts of some 400 characters in chunks of 40
    whole = {}
    for r in sorted(parts, key=lambda r: (r.digest, r.part)):
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        whole[r.digest] = whole.get(r.digest, b"") + b"".join(chunked_bpe(ranks)._bytes[i] for i in ids)
    assert {k: v.decode() for k, v in whole.items()} == long


def test_no_texts_give_no_rows(spark, ranks):
    assert chunked_encoding_digests(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
