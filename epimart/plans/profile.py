"""Profile of the raw tables: what every column holds, and what of it staging could not read."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.casts import lenient_double, lenient_long
from epimart.sources import feeds


def _cast(data_type: str) -> Callable[[str], Column]:
    return lambda c: F.col(c).try_cast(data_type)


#: How staging reads the columns that do not stay text.
READ_AS: dict[str, dict[Callable[[str], Column], tuple[str, ...]]] = {
    feeds.RAW_COUNTY: {
        _cast("bigint"): ("COUNTY_POPULATION",),
        _cast("double"): ("COVID_CASES_PER_100K", "COVID_HOSPITAL_ADMISSIONS_PER_100K", "COVID_INPATIENT_BED_UTILIZATION"),
        _cast("date"): ("DATE_UPDATED",)},
    feeds.RAW_DEATHS: {
        lenient_long: ("COVID_19_DEATHS", "TOTAL_DEATHS", "PNEUMONIA_DEATHS", "INFLUENZA_DEATHS"),
        lenient_double: ("PERCENT_OF_EXPECTED_DEATHS",),
        _cast("date"): ("WEEK_ENDING_DATE",)},
    feeds.RAW_CENSUS: {
        _cast("bigint"): ("B01003_001E", "B19013_001E", "B02001_002E", "B02001_003E", "B03003_003E", "B17001_002E",
                          "B01001_006E"),
        _cast("double"): ("B01002_001E",)},
}


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """A row per column of a raw table: rows, missing, distinct, most frequent and unreadable values.

    Rows are first counted per column and value, so a value that fills a column is one row per task
    before anything is shuffled, and each distinct value is read once.  Values are exact text; of
    equally frequent ones the smallest by code point stands.  A table without rows has zero counts.
    """
    columns = table.columns
    values = table.unpivot([], columns, "column_name", "value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    readable, typed = F.lit(True), []
    for read, names in READ_AS[name].items():
        readable = F.when(F.col("column_name").isin(*names), read("value").isNotNull()).otherwise(readable)
        typed += names
    filled = F.col("value").isNotNull()
    profile = values.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(~filled, F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(filled, F.struct((-F.col("rows")).alias("order"), "value"))).alias("top"),
        F.sum(F.when(filled & ~readable, F.col("rows"))).alias("unreadable_count"))
    every = table.sparkSession.createDataFrame([(c, c in typed) for c in columns], "column_name string, typed boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return F.broadcast(every).join(profile, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", count("row_count").alias("row_count"),
        count("null_count").alias("null_count"), count("distinct_count").alias("distinct_count"),
        F.col("top.value").alias("top_value"), count(-F.col("top.order")).alias("top_count"),
        F.when(F.col("typed"), count("unreadable_count")).alias("unreadable_count"))


def profile_raw_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of several raw tables, by name."""
    result = None
    for name, table in tables.items():
        profile = profile_table(name, table)
        result = profile if result is None else result.unionByName(profile)
    return result
