"""The named jobs of this subpackage: each applies one operator to its whole table.

Every job takes (spark, data_dir), a folder of Parquet tables named after their content.
Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR, which
every Python process of the cluster has.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm.chunked_bpe import chunked_encoding_digests
from epimart.llm.jaccard_join import near_duplicate_texts
from epimart.llm.line_dedup import remove_repeated_lines
from epimart.llm.packing import pack, token_pieces
from epimart.llm.robust_outliers import quality_outliers
from epimart.llm.rule_ensemble import held_out, learn_quality, with_quality
from epimart.llm.substring_dedup import remove_repeated_passages
from epimart.llm.url_filter import judge_urls
from epimart.llm.vector_dedup import near_duplicate_vectors
from epimart.llm.word_bpe import encoding_digests

#: Hosts and path starts whose pages are taken or left whatever their URL says.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encoding_digests(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the byte-level ids and the decoded bytes of every document."""
    return chunked_encoding_digests(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier window of three."""
    return remove_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL, and why."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048."""
    return pack(token_pieces(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings that have the same label."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def ngram_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_texts(_table(spark, data_dir, "documents"), k=3, percent=90)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words from earlier ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return remove_repeated_passages(docs, k=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two thirds of the ids."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, learn_quality(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def robust_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it belongs to the bulk of its language and source."""
    return quality_outliers(_table(spark, data_dir, "documents"))
