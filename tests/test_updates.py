"""Merging late and revised county deliveries (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from epimart.plans import updates
from epimart.plans.models import stage_county_covid
from epimart.sources import feeds

from test_parsing import delivery
from worked_example import county_raw


def merged(spark, rows):
    base = stage_county_covid(county_raw(spark))
    typed = updates.valid_county_updates(spark.createDataFrame(rows, feeds.COUNTY_UPDATES_SCHEMA))
    return updates.merge_county_updates(base, typed)


def test_latest_delivery_wins_and_repeats_count_once(spark):
    rows = [
        delivery(1, "01001", "2022-02-24T00:00:00.000", cases="111"),
        delivery(2, "01001", "2022-02-24T00:00:00.000", cases="222"),
        delivery(2, "01001", "2022-02-24T00:00:00.000", cases="222"),   # exact repeat
        delivery(3, "01777", "2022-02-24T00:00:00.000", cases="7"),     # a missing week
        delivery(3, "01001", "2022-03-03T00:00:00.000", cases="oops"),  # invalid: ignored
    ]
    out = merged(spark, rows).collect()
    key = [r for r in out if (r["county_fips"], r["date_updated"]) == ("01001", dt.date(2022, 2, 24))]
    assert [(r["covid_cases_per_100k"], r["batch_id"]) for r in key] == [(222.0, 2)]
    assert [r["batch_id"] for r in out if r["county_fips"] == "01777"] == [3]
    untouched = [r for r in out if (r["county_fips"], r["date_updated"]) == ("01001", dt.date(2022, 3, 3))]
    assert [(r["covid_cases_per_100k"], r["batch_id"]) for r in untouched] == [(50.0, None)]
    assert len(out) == 6


def test_merge_ignores_order_and_reapplication(spark):
    rows = [delivery(2, "01003", "2022-02-24T00:00:00.000", cases="5"),
            delivery(1, "01003", "2022-02-24T00:00:00.000", cases="9")]
    once = sorted(map(tuple, merged(spark, rows).collect()), key=str)
    twice = sorted(map(tuple, merged(spark, rows + rows[::-1]).collect()), key=str)
    assert once == twice
