"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the one before it kept.  Its result is
written as Parquet and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm.jaccard_join import near_duplicate_texts
from epimart.llm.line_dedup import remove_repeated_lines
from epimart.llm.packing import pack, token_pieces
from epimart.llm.rule_ensemble import learn_quality, with_quality
from epimart.llm.substring_dedup import remove_repeated_passages
from epimart.session import new_run_folder

PASSAGE_WORDS = 50  # shorter repeats, such as quotations and set phrases, stay


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the folder's labels, finds good; null texts count as empty."""
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(docs, model, "_quality").where("_quality >= 0.5").select(*docs.columns)


def _cut(docs: DataFrame, remove: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with what ``remove`` leaves of their texts.

    A document of which nothing is left goes: all that it said stands elsewhere.  Null and empty
    texts stay.  Further columns may have any names, those of the operator's counts too.
    """
    apart = {c: f"own {c}" for c in docs.columns if c not in ("doc_id", "text")}
    cut = remove(docs.withColumnsRenamed(apart))
    cut = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.select([F.col(apart.get(c, c)).alias(c) for c in docs.columns])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines in windows of three that stand in an earlier place."""
    return _cut(docs, remove_repeated_lines)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its 5-word shingles.

    Null and empty texts are in no group and stay, and so do rows without a doc_id.
    """
    groups = near_duplicate_texts(docs.select("doc_id", "text"), k=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(
        *docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that stand in one with a smaller id."""
    return _cut(docs, lambda docs: remove_repeated_passages(docs, PASSAGE_WORDS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048 tokens; null texts count as empty."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
