"""Readers of the landed feeds and the raw tables built from them.

Three feeds land as tables:

* county records (``county_feed``), thirteen text columns plus the load time;
* later county deliveries (``county_updates``), in daily batches;
* census responses (``census_rows``): one row per inner array of a
  header-first array-of-arrays response;
* fetched pages of the weekly deaths feed (``death_pages``): one JSON array of
  record objects per page fetch.

Every reader declares its schema, so nothing is inferred at scale.  The raw
tables keep all values as text with upper-cased column names; typing and
checks belong to staging.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epimart.operators.joins import broadcast_if_small

# Text columns of a county record, in feed order.
COUNTY_TEXT_COLUMNS = (
    "record_id", "county", "county_fips", "state", "county_population",
    "health_service_area_number", "health_service_area", "health_service_area_population",
    "covid_inpatient_bed_utilization", "covid_hospital_admissions_per_100k",
    "covid_cases_per_100k", "covid_19_community_level", "date_updated",
)

# Keys of a weekly-deaths record object, in output order.
DEATH_RECORD_KEYS = (
    "data_as_of", "start_date", "end_date", "group", "year", "month", "mmwr_week",
    "week_ending_date", "state", "covid_19_deaths", "total_deaths",
    "percent_of_expected_deaths", "pneumonia_deaths", "pneumonia_and_covid_19_deaths",
    "influenza_deaths", "pneumonia_influenza_or_covid", "footnote",
)

# Header names of a census response: county name, the nine survey variables
# (total population, median household income, median age, white, black, asian,
# hispanic, below poverty, elderly), then the state and county codes.
CENSUS_HEADER = (
    "NAME", "B01003_001E", "B19013_001E", "B01002_001E", "B02001_002E", "B02001_003E",
    "B02001_005E", "B03003_003E", "B17001_002E", "B01001_006E", "state", "county",
)

_TEXT = T.StringType()

COUNTY_FEED_SCHEMA = T.StructType(
    [T.StructField(c, _TEXT) for c in COUNTY_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

COUNTY_UPDATES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("delivered_at", T.TimestampType())]
    + [T.StructField(c, _TEXT) for c in COUNTY_TEXT_COLUMNS]
)

CENSUS_ROWS_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(_TEXT)),
])

DEATH_PAGES_SCHEMA = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", _TEXT),
])

DEATH_RECORD_SCHEMA = T.ArrayType(T.StructType([T.StructField(k, _TEXT) for k in DEATH_RECORD_KEYS]))

# Names of the three raw tables.
RAW_COUNTY = "COUNTY_COVID_DATA"
RAW_DEATHS = "COVID_DEATHS_DATA"
RAW_CENSUS = "CENSUS_DATA"
RAW_COUNTY_UPDATES = "COUNTY_COVID_UPDATES"


def upper_case_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name (the raw-table naming rule)."""
    return df.toDF(*[c.upper() for c in df.columns])


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_county_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "county_feed", COUNTY_FEED_SCHEMA)


def read_county_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "county_updates", COUNTY_UPDATES_SCHEMA)


def read_census_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "census_rows", CENSUS_ROWS_SCHEMA)


def read_death_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "death_pages", DEATH_PAGES_SCHEMA)


def read_json_pages(spark: SparkSession, path: str, keys=DEATH_RECORD_KEYS) -> DataFrame:
    """Records of feed pages saved as files, one JSON array of record objects per file.

    For feeds that land as fetched page files rather than as a table of
    bodies.  Read in multi-line mode with a declared all-text record schema
    (keys matched case-sensitively, a missing key NULL); an empty page adds
    no rows, and files are split across tasks.
    """
    schema = T.StructType([T.StructField(k, _TEXT) for k in keys])
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_census_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Census responses saved as files (one JSON array of arrays per file, header first)
    in the shape of ``census_rows``: one row per inner array.

    Each file is one response; its identifier is a hash of the file path and its
    fetch time the file's modification time.  The arrays are parsed JVM-side.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.posexplode(F.from_json("value", "array<array<string>>")).alias("row_no", "cells"))
    return files.select("response_id", "fetched_at", F.col("row_no").cast("int"), "cells")


# ---------------------------------------------------------------------------
# Raw tables
# ---------------------------------------------------------------------------

def county_raw(feed: DataFrame) -> DataFrame:
    """Raw county table: the thirteen text columns, values unchanged, names upper-cased.

    Repeats are kept and the load time is dropped; this is a narrow projection.
    """
    return upper_case_names(feed.select(*COUNTY_TEXT_COLUMNS))


def county_updates_raw(updates: DataFrame) -> DataFrame:
    """Raw updates table: every delivered column, names upper-cased."""
    return upper_case_names(updates.select("batch_id", "delivered_at", *COUNTY_TEXT_COLUMNS))


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """For each page offset only its latest fetch (a restart may fetch a page twice).

    The newest fetch time per offset is a small aggregate (one row per page), so
    the semi join keeps the page bodies in place instead of shuffling them
    through a window.
    """
    newest = pages.groupBy("page_offset").agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(newest, ["page_offset", "fetched_at"], "left_semi")


def death_records(pages: DataFrame) -> DataFrame:
    """One row per record object of the page bodies, lower-case keys, a missing key NULL.

    Parsing is JVM-side ``from_json`` with a declared all-text record schema;
    the page-level columns stay available for incremental jobs.
    """
    return pages.select(
        "page_offset", "fetched_at",
        F.inline(F.from_json("body", DEATH_RECORD_SCHEMA)),
    )


def deaths_raw(pages: DataFrame) -> DataFrame:
    """Raw deaths table: the records of each page's latest fetch, text, upper-cased names."""
    records = death_records(latest_page_fetches(pages))
    return upper_case_names(records.select(*DEATH_RECORD_KEYS))


def deaths_of_every_fetch(pages: DataFrame) -> DataFrame:
    """The records of all page fetches, named as in the raw deaths table.

    Staging chooses among these, so a page fetched again with other values gives the same
    weekly deaths in a batch run as in a stream, which sees each fetch as it arrives.
    """
    return upper_case_names(death_records(pages).select(*DEATH_RECORD_KEYS))


def census_headers(rows: DataFrame) -> DataFrame:
    """Header row of each response: ``response_id``, ``header`` (list of names)."""
    return rows.where(F.col("row_no") == 0).select("response_id", F.col("cells").alias("header"))


def census_raw(rows: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Raw census table: one row per data row, cells placed under its response's header.

    Cells are looked up by the position of each expected name in the row's own
    header, so responses that order their columns differently still line up.
    Data rows of a response without a header are dropped by the inner join.
    The header side has one row per response (one per state request); it is
    broadcast only after its size is checked (``row_bound``, the number of
    census rows, bounds it without a counting job).
    """
    data = rows.where(F.col("row_no") > 0).select("response_id", "cells")
    headers = broadcast_if_small(census_headers(rows), row_bound=row_bound)
    joined = data.join(headers, "response_id", "inner")
    columns = []
    for name in CENSUS_HEADER:
        pos = F.array_position(F.col("header"), F.lit(name))
        columns.append(
            F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(name.upper()))
    return joined.select(*columns)


def validate_census_responses(rows: DataFrame) -> DataFrame:
    """One row per response: data rows, header presence, missing names, short rows, validity.

    Expected names are matched exactly (case matters); a response without a
    header misses all twelve.  Short rows are data rows whose cell count
    differs from the header's (none can be counted without a header).
    """
    headers = census_headers(rows).select(
        "response_id",
        F.size("header").alias("header_width"),
        (F.lit(len(CENSUS_HEADER)) - F.size(F.array_intersect(
            F.array(*[F.lit(n) for n in CENSUS_HEADER]), F.col("header")))).alias("missing"),
    )
    per_response = (rows.join(broadcast_if_small(headers), "response_id", "left")
                    .groupBy("response_id")
                    .agg(F.count_if(F.col("row_no") > 0).alias("data_rows"),
                         F.bool_or(F.col("row_no") == 0).alias("has_header"),
                         F.max("missing").alias("missing"),
                         F.count_if((F.col("row_no") > 0)
                                    & (F.size("cells") != F.col("header_width")))
                         .alias("short_rows")))
    return per_response.select(
        "response_id",
        F.col("data_rows").cast("bigint").alias("data_rows"),
        F.col("has_header"),
        F.coalesce(F.col("missing"), F.lit(len(CENSUS_HEADER))).cast("bigint").alias("missing_columns"),
        F.col("short_rows").cast("bigint").alias("short_rows"),
        (F.col("has_header") & (F.coalesce(F.col("missing"), F.lit(len(CENSUS_HEADER))) == 0)
         & (F.col("short_rows") == 0)).alias("valid"),
    )
