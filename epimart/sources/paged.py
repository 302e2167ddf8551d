"""Paged JSON feeds read straight into Spark.

Open-data APIs of the kind the county and deaths feeds come from serve a
dataset as pages: ``?$limit=<n>&$offset=<k>&$order=<column>`` returns a JSON
array of record objects, and an empty array marks the end.  This module reads
such a feed as a Spark data source, so the pages are fetched by the executors
in parallel and no record passes through the driver:

* the driver finds the feed's length with single-record probes (doubling, then
  bisection: a few dozen requests), and splits ``[0, length)`` into offset
  ranges, one per input partition;
* each task fetches its range page by page.  A short page is not the end of the
  range (a server may cap page sizes), so the task keeps asking from the next
  offset until its range is done or a page comes back empty.

Records become rows of text columns named by the declared schema; a missing key
gives NULL and non-text JSON values keep their JSON text.  The order must be
total: name a unique column last, such as ``:id``.  Where records share all sort
values, an API may give them in another order for each request, so that some
would come twice and others never.

The transport is replaceable: ``http`` calls the API, ``file`` serves pages from
a saved JSON array, and ``saved`` from a table of page bodies (``page_offset``, ``body``:
a JSON array of up to 10,000 records), a copy of a feed of any size.  A large copy is
partitioned by ``block`` (``page_offset`` in half millions), so that a request opens only the files that hold its slice.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "paged_json_feed"
DEFAULT_PAGE_SIZE = 10_000
SAVED_PAGE_RECORDS = 10_000  # at most, in a page of a saved feed
SAVED_BLOCK_RECORDS = 500_000  # whose pages begin in one block of a saved feed
REQUEST_TIMEOUT_SECONDS = 60


def _http_page(location: str, order_by: str, limit: int, offset: int) -> list:
    query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": order_by})
    with urllib.request.urlopen(f"{location}?{query}", timeout=REQUEST_TIMEOUT_SECONDS) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _file_page(location: str, order_by: str, limit: int, offset: int) -> list:
    with open(location, encoding="utf-8") as f:
        records = json.load(f)
    return records[offset:offset + limit]


def _saved_pages(location: str) -> ds.Dataset:
    system, path = fs.FileSystem.from_uri(location) if ":/" in location else (fs.LocalFileSystem(), location)
    return ds.dataset(path, filesystem=system, format="parquet", partitioning="hive")


def saved_records(location: str, limit: int | None = None, offset: int = 0) -> list:
    """Records ``offset`` to ``offset + limit`` (default: all) of a feed saved as a table of page bodies."""
    saved, place, wanted = _saved_pages(location), ds.field("page_offset"), None
    if limit is not None:
        lowest, highest = offset - SAVED_PAGE_RECORDS + 1, offset + limit - 1
        wanted = (place >= lowest) & (place <= highest)
        if "block" in saved.schema.names:
            block = ds.field("block")
            wanted &= (block >= lowest // SAVED_BLOCK_RECORDS) & (block <= highest // SAVED_BLOCK_RECORDS)
    pages = saved.to_table(["page_offset", "body"], filter=wanted)
    records, first = [], None
    for page in pages.sort_by("page_offset").to_pylist():
        first = page["page_offset"] if first is None else first
        records += json.loads(page["body"])
    if limit is None or first is None:
        return records
    return records[offset - first:offset - first + limit]


def each_saved_record(location: str) -> Iterator[dict]:
    """All records of a saved feed in any order, with a few pages in memory at a time."""
    for batch in _saved_pages(location).to_batches(columns=["body"], batch_size=1, batch_readahead=1, fragment_readahead=1):
        for body in batch["body"].to_pylist():
            yield from json.loads(body)


def _saved_page(location: str, order_by: str, limit: int, offset: int) -> list:
    return saved_records(location, limit, offset)


TRANSPORTS = {"http": _http_page, "file": _file_page, "saved": _saved_page}


@dataclass
class OffsetRange(InputPartition):
    start: int
    end: int


def _text(value) -> str | None:
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict, columns: list[str]):
        self.location = options["location"]
        self.order_by = options.get("order_by", ":id")
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.pages_per_partition = int(options.get("pages_per_partition", 1))
        self.transport = options.get("transport", "http")
        self.columns = columns

    def _fetch(self, limit: int, offset: int) -> list:
        return TRANSPORTS[self.transport](self.location, self.order_by, limit, offset)

    def _has_record_at(self, offset: int) -> bool:
        return len(self._fetch(1, offset)) > 0

    def feed_length(self) -> int:
        """Number of records, found with single-record probes."""
        if not self._has_record_at(0):
            return 0
        low, high = 0, 1           # a record exists at low; test high
        while self._has_record_at(high):
            low, high = high, high * 2
        while high - low > 1:      # records exist at low, none at high
            middle = (low + high) // 2
            if self._has_record_at(middle):
                low = middle
            else:
                high = middle
        return high

    def partitions(self):
        length = self.feed_length()
        step = self.page_size * self.pages_per_partition
        ranges = [OffsetRange(start, min(start + step, length)) for start in range(0, length, step)]
        return ranges or [OffsetRange(0, 0)]

    def read(self, partition: OffsetRange):
        if partition is None:
            return
        offset = partition.start
        while offset < partition.end:
            page = self._fetch(min(self.page_size, partition.end - offset), offset)
            if not page:
                break
            for record in page:
                yield tuple(_text(record.get(c)) for c in self.columns)
            offset += len(page)


class PagedJsonFeed(DataSource):
    """Data source ``paged_json_feed``; options: location, order_by, page_size,
    pages_per_partition, transport (``http``, ``file`` or ``saved``).  A schema of text columns
    must be given."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("declare the record schema: spark.read.schema(...).format(...)")

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options, [f.name for f in schema.fields])


def read_paged_feed(spark: SparkSession, location: str, keys, order_by: str,
                    page_size: int = DEFAULT_PAGE_SIZE, pages_per_partition: int = 1,
                    transport: str = "http") -> DataFrame:
    """All records of a paged JSON feed as text columns named ``keys``."""
    spark.dataSource.register(PagedJsonFeed)
    ddl = ", ".join(f"`{k}` string" for k in keys)
    return (spark.read.schema(ddl).format(SOURCE_NAME)
            .option("location", location).option("order_by", order_by)
            .option("page_size", page_size).option("pages_per_partition", pages_per_partition)
            .option("transport", transport).load())
