"""Which county traits go with higher case rates when the others are held fixed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.plans.reports import EXCLUDED_FROM_POVERTY_REPORT

#: Traits of a county, as expressions over the county series with demographics.
TRAITS = {
    "poverty_pct": "poverty_pct",
    "elderly_pct": "elderly_pct",
    "median_age": "median_age",
    "income_thousands": "median_household_income / 1000",
    "black_pct": "100 * black_population / total_population",
    "hispanic_pct": "100 * hispanic_population / total_population",
}
RATE = "covid_cases_per_100k"
ALIKE = 1e-10  # the least eigenvalue of the traits' correlations with which a fit counts as unique


def fit(n: int, means: np.ndarray, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Least squares from moments: coefficients (intercept first) and their standard errors.

    ``means`` and ``moments`` (population covariances) are of the traits and then the fitted measure.
    None if the fit is not unique; errors are NaN without a degree of freedom.
    """
    traits, free = len(means) - 1, n - len(means)
    deviation = np.sqrt(np.diag(moments)[:traits])
    if free < 0 or (deviation <= 1e-9 * np.abs(means[:traits])).any():
        return None
    correlation = moments[:traits, :traits] / np.outer(deviation, deviation)
    if np.linalg.eigvalsh(correlation)[0] < ALIKE:
        return None
    inverse = np.linalg.inv(correlation) / np.outer(deviation, deviation)
    slopes = inverse @ moments[:traits, traits]
    rest = max(0.0, moments[traits, traits] - slopes @ moments[:traits, traits])
    variance = n * rest / free if free else np.nan
    centre = means[:traits]
    errors = np.sqrt(variance / n * np.array([1 + centre @ inverse @ centre, *np.diag(inverse)]))
    return np.array([means[traits] - slopes @ centre, *slopes]), errors


def case_rate_drivers(county: DataFrame) -> DataFrame:
    """Per year and term: the change in case rate per unit of a trait, with its standard error.

    A point is a county and year, the means over its rows.  The years' moments come from one
    aggregation that merges partial results, so only one row per year reaches the solver.
    Needs the county series with demographics; rows without a case rate or a trait take no part.
    """
    names = [*TRAITS, RATE]
    usable = county.where(F.col(RATE).isNotNull() & (F.col("state") != EXCLUDED_FROM_POVERTY_REPORT)
                          & (F.col("total_population") > 0) & (F.col("median_household_income") > 0) & (F.col("median_age") > 0))
    traits = usable.select("county_fips", M.calendar_year("date_updated").alias("year"), RATE, *[
        F.expr(made).cast("double").alias(name) for name, made in TRAITS.items()]).dropna(subset=["year", *TRAITS])
    points = traits.groupBy("county_fips", "year").agg(
        M.exact_mean(RATE).alias(RATE), *[F.avg(name).alias(name) for name in TRAITS])
    moments = points.groupBy("year").agg(
        F.count(F.lit(1)).alias("points"), F.array(*[F.avg(a) for a in names]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("moments"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year in batch.itertuples():
                found = fit(year.points, np.array(year.means), np.array(year.moments).reshape(len(names), -1))
                coefficients, errors = found or (None, None)
                yield pd.DataFrame({"year": year.year, "term": ["intercept", *TRAITS], "points": year.points,
                                    "coefficient": coefficients, "standard_error": errors})

    solved = moments.mapInPandas(solve, "year long, term string, points long, coefficient double, standard_error double")
    return solved.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("coefficient", "standard_error")})
