"""The three feeds straight from their sources into the raw tables, without a landed copy.

The county and deaths feeds are read page by page by the executors (``paged``).  The census
source answers a request for named variables with a header and a row per county; one
request can ask for all counties, or one for each state.  Each raw table is replaced on its
own once all of its requests have succeeded: a failed one leaves the table as it was and the
other tables load all the same.  Loaded tables are registered by name in the catalog.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.sources import feeds
from epimart.sources.ingest import BRONZE, CensusValidationError
from epimart.sources.paged import REQUEST_TIMEOUT_SECONDS, each_saved_record, read_paged_feed
from epimart.sources.tables import TableStore

COUNTY_ORDER = "county_fips,:id"
DEATHS_ORDER = "end_date DESC,:id"
CENSUS_BATCH_ROWS = 10_000  # of an answer, made into columns at a time
CENSUS_VARIABLES = feeds.CENSUS_HEADER[:-2]  # the source adds the state and county codes


class FetchFailed(RuntimeError):
    """Some feeds could not be loaded; their raw tables are as before."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__("not loaded: " + "; ".join(f"{name} ({e})" for name, e in sorted(failures.items())))
        self.failures = failures


@dataclass(frozen=True)
class Sources:
    """Where the feeds are, and how to ask for them (see ``paged.TRANSPORTS``)."""

    county: str
    deaths: str
    census: str
    transport: str = "http"


def _http_census(location: str, variables: Sequence[str], state: str | None) -> Iterator[list]:
    query = {"get": ",".join(variables), "for": "county:*"} | ({"in": f"state:{state}"} if state else {})
    with urllib.request.urlopen(f"{location}?{urllib.parse.urlencode(query)}", timeout=REQUEST_TIMEOUT_SECONDS) as answer:
        yield from json.loads(answer.read().decode("utf-8"))


def _saved_census(location: str, variables: Sequence[str], state: str | None) -> Iterator[list]:
    """The answer that a saved copy of the source's records gives, without variables that none has."""
    names, found = (*variables, "state", "county"), set()
    for record in each_saved_record(location):
        found.update(record)
        if found.issuperset(names):
            break
    header = [name for name in names if name in found]
    yield header
    for record in each_saved_record(location):
        if state is None or record["state"] == state:
            yield [record.get(name) for name in header]


CENSUS_TRANSPORTS = {"http": _http_census, "saved": _saved_census}


def census_columns(answer: list[list], variables: Sequence[str]) -> dict[str, list]:
    """The named columns of an answer, wherever its header puts them; raises if it is malformed."""
    header, *rows = answer or [[]]
    missing = [name for name in (*variables, "state", "county") if name not in header]
    if missing:
        raise CensusValidationError(f"census answer without {', '.join(missing)}")
    if any(len(row) != len(header) for row in rows):
        raise CensusValidationError("census answer with rows of another width than its header")
    text = lambda value: value if value is None or isinstance(value, str) else json.dumps(value)
    places = {name: header.index(name) for name in (*variables, "state", "county")}
    return {name: [text(row[at]) for row in rows] for name, at in places.items()}


def read_census(spark: SparkSession, location: str, variables: Sequence[str] = CENSUS_VARIABLES,
                states: Sequence[str | None] = (None,), transport: str = "http") -> DataFrame:
    """The named survey variables of every county, as text: one request for each of ``states``.

    The default is a single request for all counties.  State codes have two digits.
    """
    names = [*variables, "state", "county"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state in batch["state"].to_pylist():
                answer = iter(CENSUS_TRANSPORTS[transport](location, variables, state))
                header, rows = next(answer, []), list(islice(answer, CENSUS_BATCH_ROWS))
                while True:
                    columns = census_columns([header, *rows], variables)
                    yield pa.RecordBatch.from_arrays([pa.array(columns[name], pa.string()) for name in names], names)
                    if not (rows := list(islice(answer, CENSUS_BATCH_ROWS))):
                        break

    requests = spark.createDataFrame([(state,) for state in states], "state string").repartition(len(states))
    return requests.mapInArrow(fetch, ", ".join(f"`{name}` string" for name in names))


def fetch_and_load(spark: SparkSession, sources: Sources, store: TableStore) -> list[str]:
    """Replace the three raw tables from their sources and register them; their qualified names.

    All loads run at the same time.  Raises ``FetchFailed`` after the others are done if one fails.
    """
    def paged(location: str, keys: Sequence[str], order_by: str) -> DataFrame:
        return read_paged_feed(spark, location, keys, order_by, transport=sources.transport)

    reads: dict[str, Callable[[], DataFrame]] = {
        feeds.RAW_COUNTY: lambda: paged(sources.county, feeds.COUNTY_TEXT_COLUMNS, COUNTY_ORDER),
        feeds.RAW_DEATHS: lambda: paged(sources.deaths, feeds.DEATH_RECORD_KEYS, DEATHS_ORDER),
        feeds.RAW_CENSUS: lambda: read_census(spark, sources.census, transport=sources.transport),
    }
    failures: dict[str, Exception] = {}
    with ThreadPoolExecutor(max_workers=len(reads)) as pool:
        loads = {name: pool.submit(lambda read=read, name=name: store.replace(feeds.upper_case_names(read()), BRONZE, name))
                 for name, read in reads.items()}
        for name, load in loads.items():
            if load.exception():
                failures[name] = load.exception()
    loaded = [store.register(BRONZE, name) for name in reads if name not in failures]
    if failures:
        raise FetchFailed(failures)
    return loaded


def registered_rows(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count, distinct_rows) of tables in the catalog; equal rows count once, NULLs equal."""
    result = None
    for name in names:
        table = spark.table(name)
        copies = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
        row = copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
                         ).select(F.lit(name.rsplit(".", 1)[-1]).alias("table_name"), "row_count", "distinct_rows")
        result = row if result is None else result.unionByName(row)
    return result
