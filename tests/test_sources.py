"""Feed pages saved as files and cached report queries (pages made up for the tests)."""

from __future__ import annotations

import json
import os

from epimart.plans.serving import ReportCache
from epimart.sources import feeds


def test_json_pages_become_rows(spark, scratch_dir):
    pages = [
        [{"state": "Alabama", "group": "By Week", "covid_19_deaths": "40"},
         {"state": "Alaska", "group": "By Week"}],
        [{"state": "Texas", "group": "By Month", "total_deaths": "100"}],
        [],
    ]
    for i, page in enumerate(pages):
        with open(os.path.join(scratch_dir, f"page-{i}.json"), "w") as f:
            json.dump(page, f)
    rows = feeds.read_json_pages(spark, scratch_dir).collect()
    assert sorted(r["state"] for r in rows) == ["Alabama", "Alaska", "Texas"]
    alaska = [r for r in rows if r["state"] == "Alaska"][0]
    assert alaska["covid_19_deaths"] is None and alaska["group"] == "By Week"


def test_report_cache_reuses_results(spark):
    spark.createDataFrame([("Alabama", 2021, 40), ("Alaska", 2021, 3), ("Alabama", 2022, 7)],
                          "state string, year int, deaths int").createOrReplaceTempView(
        "GOLD_overview_example")
    cache = ReportCache(spark)
    text = "SELECT state, deaths FROM GOLD_overview_example WHERE year = :year ORDER BY deaths DESC"
    first = cache.query(text, {"year": 2021})
    assert cache.query(text, {"year": 2021}) is first
    assert [r["state"] for r in first.collect()] == ["Alabama", "Alaska"]
    assert cache.query(text, {"year": 2022}) is not first
    cache.refresh()
    assert cache.query(text, {"year": 2021}) is not first


def test_paged_feed_reads_every_record_once(spark, scratch_dir):
    from epimart.sources.paged import PagedFeedReader, read_paged_feed
    # a saved feed of 23 made-up records; the file transport serves it in pages
    records = [{"state": f"S{i:02d}", "covid_19_deaths": str(i)} for i in range(23)]
    records[5]["covid_19_deaths"] = 12          # a number, not text
    del records[7]["covid_19_deaths"]           # a missing key
    path = os.path.join(scratch_dir, "feed.json")
    with open(path, "w") as f:
        json.dump(records, f)
    reader = PagedFeedReader({"location": path, "transport": "file", "page_size": "4"},
                             ["state"])
    assert reader.feed_length() == 23
    assert [(p.start, p.end) for p in reader.partitions()][:2] == [(0, 4), (4, 8)]
    df = read_paged_feed(spark, path, ["state", "covid_19_deaths"], order_by="state",
                         page_size=4, pages_per_partition=2, transport="file")
    rows = {r["state"]: r["covid_19_deaths"] for r in df.collect()}
    assert len(rows) == 23 and df.rdd.getNumPartitions() == 3
    assert rows["S05"] == "12" and rows["S07"] is None and rows["S22"] == "22"


def test_paged_feed_of_no_records(spark, scratch_dir):
    from epimart.sources.paged import read_paged_feed
    path = os.path.join(scratch_dir, "empty.json")
    with open(path, "w") as f:
        json.dump([], f)
    assert read_paged_feed(spark, path, ["state"], "state", transport="file").count() == 0


def test_census_response_files(spark, scratch_dir):
    # two made-up responses with their columns in different orders
    header = list(feeds.CENSUS_HEADER)
    first = [header, ["Alder County, Alabama", "1000", "50000", "40", "1", "2", "3", "4", "5",
                      "6", "01", "001"]]
    reordered = [header[::-1], ["003", "01", "6", "5", "4", "3", "2", "1", "30", "70000", "3000",
                                "Birch County, Alabama"]]
    for i, response in enumerate((first, reordered)):
        with open(os.path.join(scratch_dir, f"state-{i}.json"), "w") as f:
            json.dump(response, f)
    rows = feeds.read_census_response_files(spark, scratch_dir)
    assert rows.where("row_no = 0").count() == 2
    raw = {r["COUNTY"]: r for r in feeds.census_raw(rows).collect()}
    assert raw["001"]["B01003_001E"] == "1000"
    assert raw["003"]["B01003_001E"] == "3000" and raw["003"]["NAME"] == "Birch County, Alabama"
