"""Streaming jobs stopped and restarted give the batch results.

Page fetches, county records and deliveries are made up for the tests and land
as files in two phases; the job runs over the first phase, stops, and restarts
from its checkpoint over the second.
"""

from __future__ import annotations

import datetime as dt
import json

from epimart.plans.models import stage_covid_deaths
from epimart.sources import feeds
from epimart.sources.tables import TableStore
from epimart.streaming import county, deaths

from test_parsing import delivery
from worked_example import census_raw, county_raw


def record(state, week_date, week, year, covid, total="100"):
    return {"group": "By Week", "state": state, "week_ending_date": f"{week_date}T00:00:00.000",
            "mmwr_week": week, "year": year, "covid_19_deaths": covid, "total_deaths": total}


def page(offset, minute, records):
    return (offset, dt.datetime(2025, 1, 2, 5, minute), json.dumps(records))


PHASE_ONE = [
    page(0, 0, [record("Alabama", "2022-02-26", "9", "2022", "40"),
                record("Alaska", "2022-02-26", "8", "2022", "3")]),
    page(1000, 1, [record("Alabama", "2022-03-05", "10", "2022", "12")]),
]
PHASE_TWO = [
    # page 1000 fetched again after the restart, with a revised count
    page(1000, 2, [record("Alabama", "2022-03-05", "10", "2022", "14")]),
    # a stale copy labelled with the previous year arrives after the newer record
    page(2000, 3, [record("Alabama", "2022-02-26", "9", "2021", "99")]),
    page(3000, 4, []),
]


def run_in_two_phases(spark, scratch_dir, phases, schema, start):
    for i, rows in enumerate(phases, start=1):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/landing/phase-{i}")
        query = start(f"{scratch_dir}/landing/*", f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        query.stop()


def all_pages(spark):
    return spark.createDataFrame(PHASE_ONE + PHASE_TWO, feeds.DEATH_PAGES_SCHEMA)


def test_page_ingest_resumes_and_refetch_replaces(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    run_in_two_phases(spark, scratch_dir, [PHASE_ONE, PHASE_TWO], feeds.DEATH_PAGES_SCHEMA,
                      lambda src, ck: deaths.start_death_page_ingest(spark, src, store, ck,
                                                                     max_files_per_trigger=1))
    got = sorted(map(tuple, store.read("bronze", feeds.RAW_DEATHS).collect()), key=str)
    expected = sorted(map(tuple, feeds.deaths_raw(all_pages(spark)).collect()), key=str)
    assert got == expected
    assert [r["COVID_19_DEATHS"] for r in store.read("bronze", feeds.RAW_DEATHS).collect()
            if r["WEEK_ENDING_DATE"].startswith("2022-03-05")] == ["14"]


def test_weekly_deaths_stream_keeps_the_staging_choice(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    run_in_two_phases(spark, scratch_dir, [PHASE_ONE, PHASE_TWO], feeds.DEATH_PAGES_SCHEMA,
                      lambda src, ck: deaths.start_weekly_deaths_stream(spark, src, store, ck,
                                                                        max_files_per_trigger=1))
    every_fetch = feeds.deaths_of_every_fetch(all_pages(spark))
    expected = sorted(map(tuple, stage_covid_deaths(every_fetch).collect()), key=str)
    got = sorted(map(tuple, deaths.current_weekly_deaths(store).collect()), key=str)
    assert got == expected
    alabama = {r["week_ending_date"]: r["covid_19_deaths"]
               for r in deaths.current_weekly_deaths(store).collect() if r["state"] == "Alabama"}
    assert alabama == {dt.date(2022, 2, 26): 40, dt.date(2022, 3, 5): 14}


def test_state_date_summary_stream_counts_late_rows(spark, scratch_dir):
    from epimart.plans.build import Models
    mo = Models(county_raw(spark), None, census_raw(spark))
    feed = county_raw(spark).toDF(*feeds.COUNTY_TEXT_COLUMNS)
    rows = [tuple(r) + (dt.datetime(2025, 1, 2, 6, i),) for i, r in enumerate(feed.collect())]
    store = TableStore(spark, f"{scratch_dir}/tables")
    run_in_two_phases(spark, scratch_dir, [rows[::2], rows[1::2]], feeds.COUNTY_FEED_SCHEMA,
                      lambda src, ck: county.start_state_date_partials(
                          spark, src, mo.stg_census, store, ck, max_files_per_trigger=1))
    got = sorted(map(tuple, county.current_state_date_summary(spark, store).collect()), key=str)
    expected = sorted(map(tuple, mo.state_date_summary.collect()), key=str)
    assert got == expected


def test_state_date_summary_stream_reads_only_what_it_sums(spark, scratch_dir, monkeypatch):
    from epimart.plans.build import Models
    started = []
    monkeypatch.setattr(county, "_start", lambda stream, *rest: started.append(stream))
    census = Models(county_raw(spark), None, census_raw(spark)).stg_census
    county.start_state_date_partials(spark, scratch_dir, census, TableStore(spark, f"{scratch_dir}/tables"), "checkpoint")
    assert {"state", "date_updated", "county_fips", "covid_cases_per_100k"} <= set(started[0].columns)
    assert not {"record_id", "loaded_at", "county_population", "health_service_area"} & set(started[0].columns)


def test_merged_partials_count_a_county_of_two_parts_once(spark):
    from pyspark.sql import functions as F

    from epimart.plans import models as m
    schema = ("state string, county_fips string, covid_cases_per_100k double, "
              "covid_hospital_admissions_per_100k double, covid_inpatient_bed_utilization double")
    parts = [spark.createDataFrame(rows, schema).withColumn("date_updated", F.lit("2022-02-24").cast("date"))
             for rows in ([("Ohio", "39001", 1.5, None, 2.0), (None, "39003", None, None, None)],
                          [("Ohio", "39001", 2.5, None, None), ("Ohio", "39005", 5.0, None, 4.0)])]
    merged = m.merge_county_date_partials(m.county_date_partials(parts[0]).unionByName(m.county_date_partials(parts[1])))
    got = {r[0]: tuple(r)[2:] for r in m.state_date_summary_of(merged).collect()}
    assert got == {"Ohio": (3.0, None, 3.0, 2), None: (None, None, None, 1)}
    assert sorted(merged.where("county_fips IS NOT NULL AND covid_cases_per_100k__n IS NULL")
                  .select("county_fips").collect()) == [("39001",), ("39003",), ("39005",)]


def test_county_updates_stream_equals_batch_merge(spark, scratch_dir):
    from epimart.plans import updates
    from epimart.plans.models import stage_county_covid
    rows = [delivery(1, "01001", "2022-02-24T00:00:00.000", cases="111"),
            delivery(2, "01001", "2022-02-24T00:00:00.000", cases="222"),
            delivery(2, None, "2022-02-24T00:00:00.000"),
            delivery(3, "01777", "2022-03-03T00:00:00.000", cases="7")]
    store = TableStore(spark, f"{scratch_dir}/tables")
    run_in_two_phases(spark, scratch_dir, [rows[:2], rows[2:]], feeds.COUNTY_UPDATES_SCHEMA,
                      lambda src, ck: county.start_county_updates_stream(
                          spark, src, store, ck, max_files_per_trigger=1))
    base = stage_county_covid(county_raw(spark))
    got = sorted(map(tuple, county.publish_current_county(spark, base, store).collect()), key=str)
    typed = updates.valid_county_updates(spark.createDataFrame(rows, feeds.COUNTY_UPDATES_SCHEMA))
    expected = sorted(map(tuple, updates.merge_county_updates(base, typed).collect()), key=str)
    assert got == expected
    assert county.logged_quarantine(store).count() == 1
