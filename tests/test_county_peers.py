"""Counties most alike, against all pairs of counties made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from epimart.plans.peers import boxes_of, boxes_within, county_peers

COUNTY = "county_fips string, date_updated date, covid_cases_per_100k double"
CENSUS = "state_fips string, county string, total_population long, median_household_income long, median_age double, " \
         "elderly_population long, poverty_population long"


def tables(spark, census, without=()):
    day = dt.date(2022, 1, 6)
    rates = [(r[0] + r[1], day, float(i + d)) for i, r in enumerate(census) for d in (0, 4) if r[1] not in without]
    return spark.createDataFrame(rates + [(census[0][0] + census[0][1], day, None)], COUNTY), spark.createDataFrame(census, CENSUS)


@pytest.mark.parametrize("slab, age", [(2000, None), (20, None), (20, 40.0)])
def test_peers_are_the_nearest_of_all(spark, slab, age):
    r = np.random.default_rng(7)
    census = [("01", f"{i:03}", 1000, int(r.integers(20, 90)) * 1000, age or float(r.integers(30, 50)), int(r.integers(50, 300)),
               int(r.integers(50, 300))) for i in range(150)]
    odd = [("02", "001", 0, *census[0][3:]), ("02", "002", *census[0][2:6], None), ("02", "003", *census[0][2:]),
           ("02", "003", *census[0][2:]), ("02", "004", *census[0][2:])]
    found = {x.county_fips: x for x in county_peers(*tables(spark, census + odd, without=("004",)), slab).collect()}
    kept = [i for i in range(150) if i != 4]
    x = np.array([[c[3], c[4], c[5] / c[2], c[6] / c[2]] for c in census])[kept]
    x = x / np.where(x.std(0) > 0, x.std(0), 1)
    assert set(found) == {f"01{i:03}" for i in kept}
    for at, i in enumerate(kept):
        distance = np.sqrt(((x - x[at]) ** 2).sum(1))
        distance[at] = np.inf
        row = found[f"01{i:03}"]
        peers = [int(p[2:]) for p in row.peers]
        assert len(set(peers)) == 10 and row.avg_cases_per_100k == i + 2
        assert distance[[kept.index(p) for p in peers]] == pytest.approx(np.sort(distance)[:10])
        assert row.peer_avg_cases_per_100k == pytest.approx(np.mean(peers) + 2)


def test_few_counties_have_few_peers(spark):
    one = ("01", "001", 100, 50000, 40.0, 10, 10)
    assert [tuple(r) for r in county_peers(*tables(spark, [one])).collect()] == [("01001", [], 2.0, None)]
    alike = [("01", c, *one[2:]) for c in ("003", "001", "002")]
    found = {r.county_fips: r.peers for r in county_peers(*tables(spark, alike)).collect()}
    assert found == {"01001": ["01002", "01003"], "01002": ["01001", "01003"], "01003": ["01001", "01002"]}
    county, census = tables(spark, [one])
    assert county_peers(county.where("false"), census).count() == 0


def test_few_boxes_are_searched_for_a_county():
    at = np.random.default_rng(3).normal(size=(8000, 4))
    lows, highs = boxes_of(at, 64)
    assert len(lows) == 64
    inside = [np.flatnonzero(((at >= low) & (at < high)).all(1)) for low, high in zip(lows, highs)]
    assert sorted(np.concatenate(inside)) == list(range(8000)) and max(map(len, inside)) == 125
    searched = [len(boxes_within(at[i], np.sort(np.sqrt(((at[own] - at[i]) ** 2).sum(1)))[10], lows, highs))
                for own in inside for i in own[:5]]
    assert np.mean(searched) < 16


def test_boxes_of_equal_points_stay_whole():
    assert len(boxes_of(np.ones((50, 4)), 8)[0]) == 1
    lows, highs = boxes_of(np.repeat([[0.0, 1.0], [0.0, 3.0]], [40, 10], axis=0), 8)
    assert sorted(lows[:, 1]) == [-np.inf, 3.0] and sorted(highs[:, 1]) == [3.0, np.inf]
