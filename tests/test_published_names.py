"""Streams that share a log, published names, and means and trends at their edges."""

import datetime
import os

from epimart.functions.casts import is_integer_text
from epimart.plans import queries, reports, trends
from epimart.sources.tables import TableStore, stream_unit


def test_streams_with_own_checkpoints_keep_their_epochs_apart(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    for checkpoint, value in (("one", 1), ("two", 2), ("one", 3)):  # the third replays the first's epoch
        store.append_unit(spark.createDataFrame([(value,)], "v int"), "bronze", "log", stream_unit(checkpoint, 0))
    assert sorted(r.v for r in store.read_units("bronze", "log").collect()) == [1, 2]


def test_headline_averages_rates_at_full_precision(spark):
    rows = spark.createDataFrame([(1, 1 / 3), (2, 2 / 3), (3, None)], "total_covid_deaths long, avg_fatality_rate double")
    assert reports.overview_headline(rows).first() == (3, 6, 0.5)


def test_trend_has_no_previous_week_after_a_gap(spark):
    weeks = [(datetime.date(2021, 1, d), n) for d, n in ((2, 1), (9, 4), (23, 9))]
    rows = spark.createDataFrame([("Ohio", d, n, 1.0) for d, n in weeks],
                                 "state string, week_ending_date date, covid_19_deaths long, covid_pct_of_total_deaths double")
    found = {r.week_ending_date.day: r.previous_covid_19_deaths for r in trends.state_week_trend(rows).collect()}
    assert found == {2: None, 9: 1, 23: None}


def test_integer_text_must_fit_and_end(spark):
    rows = spark.createDataFrame([("10",), ("10\n",), ("9" * 20,), ("-3",)], "t string")
    assert [r[0] for r in rows.select(is_integer_text("t")).collect()] == [True, False, False, True]


def test_jobs_publish_their_models_by_name(spark, small_dir):
    rows = queries.stage_census(spark, small_dir).count()
    assert spark.table("SILVER_stg_census").count() == rows
    for _ in range(2):  # a second run moves the table to its new version
        rows = queries.demographic_vulnerability(spark, small_dir).count()
        assert spark.table("GOLD.mart_demographic_vulnerability").count() == rows
