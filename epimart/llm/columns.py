"""Helpers for tables that may hold any further columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def attach(docs: DataFrame, found: DataFrame, value: str, key: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` with the column ``value`` of ``found``, null where no key fits, and that column's name.

    ``found`` has one row per key at most.  The value gets a name that ``docs`` lacks, so the
    columns of ``docs`` may have any names.
    """
    name = free_name(docs, value)
    return docs.join(found.select(key, F.col(value).alias(name)), key, "left").select(*docs.columns, name), name
