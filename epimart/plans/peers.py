"""Each county next to the counties most like it, wherever they lie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.functions.geography import county_key
from epimart.operators.topk import top_k_per_group
from epimart.session import ensure_checkpoint_dir

PEERS = 10
CELL = 2000  # counties in a box, about
BOX_SAMPLE = 50_000  # counties that the boxes are laid out by
TRAITS = {
    "income": "CAST(median_household_income AS DOUBLE)",
    "age": "CAST(median_age AS DOUBLE)",
    "elderly": "elderly_population / total_population",
    "poverty": "poverty_population / total_population",
}


def _counties(stg_county: DataFrame, stg_census: DataFrame) -> DataFrame:
    """(county_fips, cases, the traits) of counties with a case rate and one census row that has all traits."""
    rates = stg_county.where(F.col("covid_cases_per_100k").isNotNull()).groupBy("county_fips").agg(
        M.exact_mean("covid_cases_per_100k").alias("cases"))
    wanted = ["total_population", "median_household_income", "median_age", "elderly_population", "poverty_population"]
    census = stg_census.groupBy(county_key("state_fips", "county").alias("county_fips")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(c).alias(c) for c in wanted])
    census = census.where("rows = 1 and total_population > 0 and median_household_income > 0 and median_age > 0")
    return rates.join(census.dropna(subset=wanted), "county_fips").select(
        "county_fips", "cases", *[F.expr(made).alias(name) for name, made in TRAITS.items()])


def boxes_of(sample: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of boxes that cover all points; each holds about as many of ``sample``.

    A box is halved where it is widest.  One whose points are all alike stays whole.
    """
    width = sample.shape[1]
    boxes = [(sample, np.full(width, -np.inf), np.full(width, np.inf))]
    while len(boxes) < cells:
        halves = []
        for inside, low, high in boxes:
            side = int(np.argmax(np.ptp(inside, axis=0))) if len(inside) > 1 else 0
            cut = np.median(inside[:, side]) if len(inside) > 1 else -np.inf
            below = inside[:, side] < cut
            if not below.any():  # half of the points or more share the least value
                above = inside[inside[:, side] > cut, side]
                if not len(above):
                    halves.append((inside, low, high))
                    continue
                cut = above.min()
                below = inside[:, side] < cut
            end, start = high.copy(), low.copy()
            end[side] = start[side] = cut
            halves += [(inside[below], low, end), (inside[~below], start, high)]
        if len(halves) == len(boxes):
            break
        boxes = halves
    return np.array([low for _, low, _ in boxes]), np.array([high for _, _, high in boxes])


def boxes_within(at: np.ndarray, reach: float, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """The boxes that a ball of radius ``reach`` around ``at`` touches."""
    gap = np.maximum(np.maximum(lows - at, at - highs), 0)
    return np.flatnonzero(np.sqrt((gap ** 2).sum(1)) <= reach * (1 + 1e-9))


def _nearest(places: np.ndarray, others: np.ndarray, k: int):
    """For each of ``places``, distances to and positions of its ``k`` nearest of ``others``; equally near ones keep their order."""
    for at in places:
        distance = np.sqrt(((others - at) ** 2).sum(1))
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(distance) > k else np.arange(len(distance))
        near = near[np.argsort(distance[near], kind="stable")[:k]]
        yield distance[near], near


def county_peers(stg_county: DataFrame, stg_census: DataFrame, cell: int = CELL) -> DataFrame:
    """Per county: its ten nearest by income, age, elderly and poverty share, and their mean case rate next to its own.

    Traits count in standard deviations; one that does not vary is left out.  Counties are dealt into boxes
    over all traits.  The nearest in a county's own box bound how far its peers can be, so only boxes within
    that reach are searched, and the result is exact.  Counties with equal traits have the same neighbours and
    are searched for once; of them, only the first by code can be anybody's peers.
    """
    ensure_checkpoint_dir(stg_county.sparkSession)
    counties = _counties(stg_county, stg_census).checkpoint()
    size = counties.agg(F.count(F.lit(1)).alias("n"), *[
        F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in TRAITS]).first()
    at = [f"{c}_at" for c in TRAITS]
    points = counties.select("county_fips", "cases", *[
        (F.col(c) / F.lit(size[c]) if size[c] else F.lit(0.0)).alias(x) for c, x in zip(TRAITS, at)])
    k = PEERS + 1  # with the county itself
    firsts = top_k_per_group(points, at, [F.asc("county_fips")], k).drop("rank")
    # Where the boxes end affects only the time taken.
    sample = points.select(*at).orderBy(F.xxhash64("county_fips")).limit(BOX_SAMPLE).toPandas().to_numpy(float)
    lows, highs = boxes_of(sample, -(-size["n"] // cell)) if len(sample) else (np.full((1, len(at)), -np.inf), np.full((1, len(at)), np.inf))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(box=[int(((x >= lows) & (x < highs)).all(1).argmax()) for x in rows[at].to_numpy()])

    def reach(own: pd.DataFrame) -> pd.DataFrame:
        places, others = own[at].drop_duplicates(), own[at].to_numpy()
        found = [boxes_within(x, d[-1] if len(d) == k else np.inf, lows, highs)
                 for x, (d, _) in zip(places.to_numpy(), _nearest(places.to_numpy(), others, k))]
        return places.assign(boxes=found)

    def search(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("county_fips", ignore_index=True)  # equally near ones come in this order
        distances, found = zip(*_nearest(asked[at].to_numpy(), others[at].to_numpy(), k)) if len(asked) else ((), ())
        times, found = [len(i) for i in found], np.concatenate([*found, []]).astype(int)
        return asked[at].loc[asked.index.repeat(times)].assign(
            distance=np.concatenate([*distances, []]), peer=others["county_fips"].to_numpy()[found], peer_cases=others["cases"].to_numpy()[found])

    place = ", ".join(f"{x} double" for x in at)
    boxed = firsts.mapInPandas(deal, f"county_fips string, cases double, {place}, box int").checkpoint()
    asked = boxed.groupBy("box").applyInPandas(reach, f"{place}, boxes array<int>").select(*at, F.explode("boxes").alias("box"))
    near = asked.groupBy("box").cogroup(boxed.groupBy("box")).applyInPandas(
        search, f"{place}, distance double, peer string, peer_cases double")
    around = near.groupBy(*at).agg(F.slice(F.array_sort(F.collect_list(
        F.struct("distance", "peer", "peer_cases"))), 1, k).alias("around"))
    peers = F.slice(F.filter("around", lambda p: p["peer"] != F.col("county_fips")), 1, PEERS)
    total = F.aggregate("peers", F.lit(0.0), lambda sum_, p: sum_ + p["peer_cases"])
    return points.join(around, at).withColumn("peers", peers).select(
        "county_fips", F.col("peers.peer").alias("peers"), F.col("cases").alias("avg_cases_per_100k"),
        F.try_divide(total, F.size("peers")).alias("peer_avg_cases_per_100k"))
