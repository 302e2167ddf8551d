"""Line dedup over overlapping windows of three lines.

Each three consecutive lines that hold more than white space make a window
(compared without white space at the lines' ends).  A window's first occurrence,
by document id and position, stays; the lines of every later one go.  Windows
overlap, so a longer repeated passage goes as a whole, and since each removed
line repeats an earlier one, every line keeps at least one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm.columns import attach, free_name

WINDOW = 3


def _lines(text: Column) -> Column:
    """The lines that hold more than white space, with their numbers."""
    lines = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(
        i.alias("at"), F.btrim(x, F.lit(" \t\x0b\x0c\r")).alias("line")))
    return F.filter(lines, lambda x: x["line"] != "")


def _windows(lines: Column) -> Column:
    def window(i: Column) -> Column:
        own = [F.get(lines, i + k) for k in range(WINDOW)]
        return F.struct(F.xxhash64(*[x["line"] for x in own]).alias("a"),
                        F.xxhash64(F.lit(1), *[x["line"] for x in own]).alias("b"),
                        own[0]["at"].alias("first"), own[-1]["at"].alias("last"))

    size = F.size(lines)
    return F.when(size >= WINDOW, F.transform(F.sequence(F.lit(0), size - WINDOW), window))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and the numbers (from 0) of the lines that repeat an earlier window; others have no row."""
    # The lines are a column of their own: an expression inside a lambda runs for each element.
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", _lines(F.col("text")).alias("lines"))
    windows = lines.select("doc_id", F.inline(_windows(F.col("lines"))))
    place = F.struct("doc_id", "first")
    first = (windows.groupBy("a", "b").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
             .where("kept < latest").select("a", "b", "kept"))
    later = windows.join(first, ["a", "b"]).where(place > F.col("kept"))
    covered = F.flatten(F.collect_list(F.sequence("first", "last")))
    return later.groupBy("doc_id").agg(F.array_distinct(covered).alias("lines"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``, and n_lines and n_removed.

    Null texts stay null and empty ones empty.  Rows that share a doc_id are one document and
    are cut alike; rows without a doc_id stay as they are.
    """
    found_docs, found = attach(docs, repeated_lines(docs), "lines")
    lines = free_name(found_docs, "lines")
    split = found_docs.withColumn(lines, F.split("text", "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(found))
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n")
    return split.withColumns({
        "text": F.when(F.col(found).isNull() | F.col("text").isNull(), F.col("text")).otherwise(text),
        "n_lines": F.greatest(F.size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size(F.col(found)), F.lit(0)).cast("long")}).drop(found, lines)
