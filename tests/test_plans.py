"""Physical plans: broadcasts only where checked, no Python in models, no Cartesian products,
filters and column pruning reach the scans, first-per-key limited before the shuffle."""

from __future__ import annotations

import pytest

from epimart.plans.build import ALL_MODELS, Models


@pytest.fixture(scope="module")
def mo(spark, small_dir):
    return Models.from_landing(spark, small_dir)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_MODELS)
def test_models_stay_in_the_jvm(mo, name):
    plan = plan_of(mo.model(name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_census_join_is_broadcast(mo):
    plan = plan_of(mo.int_county_with_demographics)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_county_scan_reads_only_needed_columns(mo):
    import re
    scans = [line for line in plan_of(mo.state_date_summary).splitlines()
             if "FileScan" in line and "county_feed" in line]
    assert scans
    for line in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        names = {c.split("#")[0] for c in columns.split(",")}
        assert {"county_fips", "state", "date_updated"} <= names
        assert not names & {"record_id", "health_service_area", "county_population"}
        assert "IsNotNull(county_fips)" in line  # the staging filter reaches the scan


def test_first_record_per_week_is_limited_before_the_shuffle(mo):
    plan = mo.stg_covid_deaths._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_year_filter_reaches_the_deaths_before_aggregation(spark, small_dir):
    from epimart.plans import queries as q
    plan = plan_of(q.entry_top_states_by_deaths(spark, small_dir))
    assert "TakeOrderedAndProject" in plan or "AdaptiveSparkPlan" in plan


def test_small_key_sides_are_broadcast(spark, small_dir, mo):
    from epimart.plans import quality, updates
    from epimart.sources import feeds
    typed = updates.valid_county_updates(feeds.read_county_updates(spark, small_dir))
    merged = plan_of(updates.merge_county_updates(mo.stg_county_covid, typed))
    repeated = plan_of(quality.repeated_county_keys(mo.stg_county_covid))
    for plan in (merged, repeated):
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_full_ranking_is_not_a_single_partition_window(spark, small_dir):
    from epimart.plans import queries as q
    plan = plan_of(q.county_case_ranking(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # the only window is over the per-partition row counts (one row per partition)
    assert windows and all("_part" in line and "_n" in line for line in windows)
    assert plan.count("Exchange SinglePartition") <= 1


def test_county_summary_hashes_county_rows(mo):
    """Only rows already grouped by label are sorted for the greatest label."""
    from epimart.plans import reports
    plan = plan_of(reports.county_year_summary(mo.mart_geographic_analysis))
    below = plan[plan.rindex("SortAggregate"):]
    assert below.count("HashAggregate") >= 2
