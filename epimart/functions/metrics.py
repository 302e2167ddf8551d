"""Metric formulas of the models and reports, as Column expressions.

Rounding is half away from zero on the exact value: every quotient and product
is computed in DecimalType (exact for the integer counts and for measures that
arrive as decimal text with at most six places) and rounded there, then cast to
double.  Rounding the double directly would round values such as 1.005 down.

Means are computed the same way: the sum runs in DecimalType, so it is exact and
does not depend on how Spark splits the rows over partitions.  A rerun on a
different cluster layout gives bit-identical results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types used for exact arithmetic.  Counts and populations fit 18
# digits; measures are decimal text with at most six places.
COUNT = "decimal(18,0)"
MEASURE = "decimal(18,6)"
SHARE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_millionths(c: Column | str) -> Column:
    """A measure as a long count of millionths, rounded half away from zero.

    Exact for measures with at most six decimals.  ``round`` on a double goes through
    decimal text for every row; twice the fraction, cut to a whole number, is the same step up or down.
    """
    scaled = _col(c) * 1000000
    whole = scaled.cast("bigint")
    return whole + ((scaled - whole) * 2).cast("bigint")


def _whole_millionths_sql(value: str) -> str:
    """:func:`whole_millionths` of a SQL expression, for use next to ``div``."""
    scaled = f"({value} * 1000000)"
    return f"(CAST({scaled} AS BIGINT) + CAST(({scaled} - CAST({scaled} AS BIGINT)) * 2 AS BIGINT))"


def millionths(c: Column | str) -> Column:
    """A measure with at most six decimals as an exact decimal count of millionths."""
    return whole_millionths(c).cast("decimal(18,0)")


# A sum of millionths is kept in two longs, as decimals beyond 18 digits cost an
# object for every row and merge: neither part can overflow below 2^32 rows.
LOW_BITS = 31


def split_sum(c: Column | str, name: str) -> list[Column]:
    """Exact sum of a measure's millionths as the aggregates ``<name>__high`` and ``<name>__low``."""
    whole = whole_millionths(c)
    return [F.sum(F.shiftright(whole, LOW_BITS)).alias(f"{name}__high"),
            F.sum(whole.bitwiseAND(F.lit(2 ** LOW_BITS - 1))).alias(f"{name}__low")]


def joined_sum(name: str) -> Column:
    """Total of the millionths whose sums were taken by :func:`split_sum`, as an exact decimal."""
    high, low = (F.sum(f"{name}__{part}").cast("decimal(19,0)") for part in ("high", "low"))
    return high * F.lit(2 ** LOW_BITS).cast("decimal(10,0)") + low


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values, summed exactly; NULL when there are none."""
    c = _col(c)
    return F.try_divide(F.sum(c.cast(MEASURE)).cast("double"), F.count(c))


def _sql_name(c: Column | str) -> str | None:
    return f"`{c}`" if isinstance(c, str) else None


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``round(part / whole * 100, places)`` of two counts; NULL if a part is NULL or whole is 0.

    Counts in the usual range take an exact integer path (``div`` on longs,
    fully code-generated); anything else falls back to decimal arithmetic.
    Both round half away from zero on the exact quotient.
    """
    numerator = _col(part).cast(COUNT) * F.lit(100).cast("decimal(3,0)")
    exact = F.round(F.try_divide(numerator, _col(whole).cast(COUNT)), places).cast("double")
    p, w = _sql_name(part), _sql_name(whole)
    if p is None or w is None:
        return exact
    scale = 10 ** (places + 2)
    fast = F.expr(
        f"CAST((2 * {p} * {scale} + {w}) div (2 * {w}) AS DOUBLE) / {10 ** places}")
    in_range = (_col(part) >= 0) & (_col(part) <= 10 ** 11) & (_col(whole) > 0) & (
        _col(whole) <= 10 ** 15)
    return F.when(in_range, fast).otherwise(exact)


def county_vulnerability_index(elderly: Column | str, population: Column | str,
                               cases: Column | str) -> Column:
    """Elderly share in percent (unrounded) times the case rate / 100, rounded to 2 places.

    Equal to ``elderly * cases / population``.  Computed exactly, so 100 of 3000
    residents at 300 cases gives 10, not 9.99.  Values in the usual range take
    an exact integer path (case rates have at most six decimals, so they are
    whole numbers of millionths); others use decimal arithmetic.
    """
    product = _col(elderly).cast("decimal(12,0)") * _col(cases).cast("decimal(16,6)")
    exact = F.round(F.try_divide(product, _col(population).cast("decimal(12,0)")), 2).cast("double")
    e, n, c = _sql_name(elderly), _sql_name(population), _sql_name(cases)
    if e is None or n is None or c is None:
        return exact
    fast = F.expr(
        f"CAST((2 * {e} * {_whole_millionths_sql(c)} + {n} * 10000)"
        f" div (2 * {n} * 10000) AS DOUBLE) / 100")
    in_range = ((_col(elderly) >= 0) & (_col(elderly) <= 10 ** 7) & (_col(population) > 0)
                & (_col(population) <= 10 ** 10) & (_col(cases) >= 0) & (_col(cases) <= 10 ** 5))
    return F.when(in_range, fast).otherwise(exact)


def state_vulnerability_index(elderly_pct: Column | str, covid_pct: Column | str) -> Column:
    """``round(elderly_pct * covid_pct / 100, 2)`` on the already rounded shares."""
    product = _col(elderly_pct).cast(SHARE) * _col(covid_pct).cast(SHARE)
    return F.round(product / F.lit(100).cast("decimal(3,0)"), 2).cast("double")


def socioeconomic_impact(poverty_pct: Column | str, pct_expected: Column | str) -> Column:
    """``round(poverty_pct * percent_of_expected_deaths / 100, 2)``."""
    product = _col(poverty_pct).cast(SHARE) * _col(pct_expected).cast(MEASURE)
    return F.round(product / F.lit(100).cast("decimal(3,0)"), 2).cast("double")


def mortality_burden(covid_pct: Column | str, pct_expected: Column | str) -> Column:
    """``round(covid_pct * percent_of_expected_deaths / 100, 4)`` with NULL inputs counted as 0."""
    zero = F.lit(0).cast(MEASURE)
    product = F.coalesce(_col(covid_pct).cast(MEASURE), zero) * F.coalesce(
        _col(pct_expected).cast(MEASURE), zero)
    return F.round(product / F.lit(100).cast("decimal(3,0)"), 4).cast("double")


def healthcare_stress(bed_use: Column | str, admissions: Column | str,
                      negate: bool = True) -> Column:
    """Bed use times admissions per 100k, NULL inputs as 0, rounded to 4 places.

    The published mart negates the product (``0 - x``, so zero stays 0.0 and
    never becomes -0.0); ``negate=False`` gives the positive score.
    """
    zero = F.lit(0).cast(MEASURE)
    product = F.coalesce(_col(bed_use).cast(MEASURE), zero) * F.coalesce(
        _col(admissions).cast(MEASURE), zero)
    score = F.round(product, 4)
    if negate:
        score = F.lit(0).cast("decimal(1,0)") - score
    exact = score.cast("double")
    b, a = _sql_name(bed_use), _sql_name(admissions)
    if b is None or a is None:
        return exact
    # Exact integer path: both measures are whole millionths, their product is
    # whole 10^-12 units, rounded half away from zero to 10^-4.
    bed_micro, admissions_micro = (_whole_millionths_sql(f"coalesce({x}, 0)") for x in (b, a))
    fast = F.expr(f"CAST((2 * {bed_micro} * {admissions_micro} + 100000000)"
                  f" div 200000000 AS DOUBLE) / 10000")
    if negate:
        fast = F.lit(0.0) - fast
    in_range = ((F.coalesce(_col(bed_use), F.lit(0.0)).between(0, 1000))
                & (F.coalesce(_col(admissions), F.lit(0.0)).between(0, 1000)))
    return F.when(in_range, fast).otherwise(exact)


def excess_death_pct(pct_expected: Column | str) -> Column:
    """Percent of expected deaths minus 100; NULL stays NULL."""
    return _col(pct_expected) - F.lit(100)


def excess_death_tier(pct_expected: Column | str) -> Column:
    """Tier of percent of expected deaths; NULL falls through to the mildest tier."""
    c = _col(pct_expected)
    return (F.when(c >= 150, "Severe Excess")
            .when(c >= 120, "High Excess")
            .when(c >= 100, "Above Expected")
            .otherwise("Within Expected"))


def vulnerability_tier(index: Column | str) -> Column:
    """Tier of the state elderly vulnerability index; NULL gives 'Low Risk'."""
    c = _col(index)
    return F.when(c >= 2, "High Risk").when(c >= 1, "Medium Risk").otherwise("Low Risk")


def poverty_tier(avg_poverty_pct: Column | str) -> Column:
    """Tier of a mean poverty share with strict bounds; NULL gives 'Low Poverty'."""
    c = _col(avg_poverty_pct)
    return F.when(c > 15, "High Poverty").when(c > 10, "Medium Poverty").otherwise("Low Poverty")


# Community level labels in order of severity; the score is the position (1, 2, 3).
COMMUNITY_LEVELS = ("Low", "Medium", "High")


def community_level_score(level: Column | str) -> Column:
    """1, 2, 3 for exactly 'Low', 'Medium', 'High'; any other text or NULL gives NULL."""
    c = _col(level)
    score = None
    for value, label in enumerate(COMMUNITY_LEVELS, start=1):
        score = F.when(c == label, value) if score is None else score.when(c == label, value)
    return score.cast("bigint")


def community_level_label(score: Column | str) -> Column:
    """Inverse of :func:`community_level_score`."""
    c = _col(score)
    label = None
    for value, name in enumerate(COMMUNITY_LEVELS, start=1):
        label = F.when(c == value, name) if label is None else label.when(c == value, name)
    return label


def week_start(d: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def calendar_year(d: Column | str) -> Column:
    """Calendar year of a date as a long (not the feed's own year label)."""
    return F.year(_col(d)).cast("bigint")
