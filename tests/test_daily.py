"""Daily runs over a landing folder to which batches are added, and runs that stop between steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epimart.plans import daily
from epimart.plans.updates import merge_county_updates, valid_county_updates
from epimart.sources import feeds
from epimart.sources.tables import TableStore


@pytest.fixture(scope="module")
def landings(spark, small_dir, tmp_path_factory):
    """Two folders of landed feeds: one with the first batches, one with all of them."""
    folders = [str(tmp_path_factory.mktemp(name)) for name in ("first", "all")]
    middle = feeds.read_county_updates(spark, small_dir).agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for folder, batches in zip(folders, (F.col("batch_id") <= middle, F.lit(True))):
        feeds.read_county_feed(spark, small_dir).write.parquet(f"{folder}/county_feed.parquet")
        feeds.read_county_updates(spark, small_dir).where(batches).write.parquet(f"{folder}/county_updates.parquet")
        feeds.read_death_pages(spark, small_dir).write.parquet(f"{folder}/death_pages.parquet")
        feeds.read_census_rows(spark, small_dir).write.parquet(f"{folder}/census_rows.parquet")
    return folders


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_one_run_or_several_give_the_same_tables(spark, landings, scratch_dir, monkeypatch):
    first, everything = landings
    once = TableStore(spark, f"{scratch_dir}/once")
    result = daily.daily_update(spark, everything, once)
    assert result.steps_done == ["count the full load", "quarantine", "merge", "publish", "check"]
    expected, county = rows(result.models), rows(once.read("silver", "county_current"))
    counts = {r[0]: r[1:] for r in expected}
    assert len(counts) == 9 and counts["stg_county_covid"][1] > counts["stg_county_covid"][0]
    assert counts["stg_county_covid"][2] > 0 and counts["mart_geographic_analysis"][2] is None and not result.succeeded
    typed = valid_county_updates(feeds.read_county_updates(spark, everything))
    base = daily.Models.from_landing(spark, everything).stg_county_covid
    assert county == rows(merge_county_updates(base, typed))

    several = TableStore(spark, f"{scratch_dir}/several")
    assert rows(daily.daily_update(spark, first, several).models) != expected
    with monkeypatch.context() as broken:  # the second run stops before it publishes
        broken.setattr(daily, "publish_layers", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.daily_update(spark, everything, several)
    resumed = daily.daily_update(spark, everything, several)
    assert resumed.steps_done == ["publish", "check"]
    assert rows(resumed.models) == expected and rows(several.read("silver", "county_current")) == county
    again = daily.daily_update(spark, everything, several)
    assert again.steps_done == [] and rows(again.models) == expected


def test_marts_of_a_new_full_load_are_counted_as_published(spark, landings, scratch_dir, monkeypatch):
    """Counting them by building them again would double the work of the full load."""
    first, _ = landings
    expected = {r["model"]: r["rows_before"] for r in daily.daily_update(
        spark, first, TableStore(spark, f"{scratch_dir}/built")).models.collect()}
    resumed = TableStore(spark, f"{scratch_dir}/resumed")
    daily.full_refresh(spark, first, resumed, raise_on_error=False)  # a full load of an earlier run
    assert {r["model"]: r["rows_before"] for r in daily.daily_update(spark, first, resumed).models.collect()} == expected
    monkeypatch.setattr(daily.quality, "row_counts", lambda *_: 1 / 0)
    again = daily.daily_update(spark, first, TableStore(spark, f"{scratch_dir}/published")).models
    assert {r["model"]: r["rows_before"] for r in again.collect()} == expected


def test_vulnerability_mart_takes_its_county_rows_from_the_written_county_mart(spark, landings, scratch_dir, monkeypatch):
    """Typing all county rows and joining them to the census once more would give the same."""
    first, _ = landings
    models, read, over = daily.Models.from_landing(spark, first), [], daily.Models.vulnerability_over
    expected = {name: rows(models.model(name)) for name in ("mart_geographic_analysis", "mart_demographic_vulnerability")}
    monkeypatch.setattr(daily.Models, "vulnerability_over", lambda own, county: read.extend(county.inputFiles()) or over(own, county))
    store = TableStore(spark, f"{scratch_dir}/marts")
    counts = {r["model"]: r["row_count"] for r in daily.publish_layers(spark, models, store).collect()}
    assert read and all("/mart_geographic_analysis/" in file for file in read)
    for name, wanted in expected.items():
        assert rows(store.read("GOLD", name)) == wanted and counts[name] == len(wanted)
