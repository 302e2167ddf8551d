"""Loading the raw tables from their sources (records made up for the tests)."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from epimart.sources.live import (CENSUS_VARIABLES, Sources, read_census,
                                  )
from epimart.sources.paged import each_saved_record, read_paged_feed, saved_records


def save(spark, records, folder, page=3):
    pages = [(at, json.dumps(records[at:at + page])) for at in range(0, len(records), page)]
    spark.createDataFrame(pages, "page_offset long, body string").repartition(2).write.parquet(folder)
    return folder


@pytest.fixture
def sources(spark, scratch_dir):
    county = [{"record_id": f"row-{i // 2}", "county_fips": "01001", "covid_cases_per_100k": i // 2} for i in range(10)]
    deaths = [{"state": "Alabama", "end_date": "2022-02-26", "covid_19_deaths": str(i)} for i in range(7)]
    census = [{**{name: "1" for name in CENSUS_VARIABLES}, "NAME": f"County {i}", "state": f"0{i % 2}", "county": f"00{i}"}
              for i in range(4)]
    return Sources(save(spark, county, f"{scratch_dir}/county"), save(spark, deaths, f"{scratch_dir}/deaths"),
                   save(spark, census, f"{scratch_dir}/census"), transport="saved")


def test_saved_feeds_serve_any_slice(sources):
    whole = saved_records(sources.deaths)
    assert len(whole) == 7
    assert all(saved_records(sources.deaths, n, at) == whole[at:at + n] for at in range(9) for n in range(1, 9))


def test_every_record_is_read_once(spark, sources):
    for page_size in (1, 4, 100):
        rows = read_paged_feed(spark, sources.deaths, ["covid_19_deaths"], "end_date,:id", page_size, transport="saved")
        assert sorted(r[0] for r in rows.collect()) == [str(i) for i in range(7)]


def test_census_is_asked_by_variable_and_state(spark, sources):
    rows = read_census(spark, sources.census, ["NAME"], ["00", "01"], "saved")
    assert rows.columns == ["NAME", "state", "county"] and rows.count() == 4
    assert read_census(spark, sources.census, ["NAME"], ["01"], "saved").count() == 2


def test_a_slice_opens_only_its_own_block(spark, scratch_dir):
    pages = [(0, 0, '[{"n": 1}, {"n": 2}]'), (1, 500_000, '[{"n": 3}]')]
    folder = f"{scratch_dir}/blocks"
    spark.createDataFrame(pages, "block int, page_offset long, body string").write.partitionBy("block").parquet(folder)
    assert [r["n"] for r in saved_records(folder)] == [1, 2, 3] and len(list(each_saved_record(folder))) == 3
    for file in Path(folder, "block=1").glob("part-*"):
        file.write_bytes(b"deliberately not Parquet, made up for the test")
    assert saved_records(folder, 1, 1) == [{"n": 2}]


def test_a_long_census_answer_is_taken_in_parts(spark, scratch_dir):
    counties = [{"NAME": f"County {i}", "state": "01", "county": str(i)} for i in range(25_000)]
    rows = read_census(spark, save(spark, counties, f"{scratch_dir}/census", 9000), ["NAME"], transport="saved")
    assert rows.distinct().count() == rows.count() == 25_000
