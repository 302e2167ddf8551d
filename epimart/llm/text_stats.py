"""Statistics of whole texts as Spark columns.

Words are what white space (space, tab to carriage return) parts.  Arrays that a
lambda reads are columns of their own: an expression inside a lambda would run
again for each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the other columns but ``text``, with n_words, word_chars, n_symbols,
    n_dup_lines (lines with a word that repeat an earlier line) and n_repeat_words (words in
    three-word windows that the text holds twice or more).  A null text counts as empty."""
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select(
        *others, words_of(text).alias("w"), lines.alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    size = F.size("w")
    w = F.col("w")
    windows = F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at"))))
    second = first.select(
        *others, size.cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("s"))
    s = F.col("s")
    counts = [c for c in second.columns if c != "s"]
    again = F.filter(s, lambda x, i: (i > 0) & (F.get(s, i - 1)["h"] == x["h"])
                     | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
    third = second.select(*counts, F.sort_array(F.transform(again, lambda x: x["at"])).alias("p"))
    p = F.col("p")
    covered = F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3))))
    return third.select(*counts, F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast(
        "long").alias("n_repeat_words"))
