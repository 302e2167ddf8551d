"""Every version of each county report, with the time it was valid.

A report (county code and date) begins with its staged rows.  Each later delivery that holds
another set of rows replaces them.  ``county_revisions`` derives all versions from the base
and the set of valid updates, so neither the order of arrival nor a repeated delivery matters.
``as_known_at`` gives the county table of any past moment, and ``state_report_vintages`` how
the state report has moved since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions import metrics as M
from epimart.operators.joins import deal_out
from epimart.plans.models import STG_COUNTY_COLUMNS, SUMMARY_MEASURES
from epimart.plans.updates import MERGE_KEY

HISTORY_COLUMNS = (*MERGE_KEY, *[c for c in STG_COUNTY_COLUMNS if c not in MERGE_KEY], "valid_from", "valid_to")


REPORT = ("county_fips", "_day")  # the merge key without NULLs


def _content() -> list[Column]:
    """Aggregates that tell the distinct rows of a delivery from any others, in whatever order they come."""
    cells = [x for c in STG_COUNTY_COLUMNS for x in (F.col(c).isNull(), F.col(c))]  # hashing skips NULLs
    return [F.count(F.lit(1)), F.bit_xor(F.xxhash64(*cells)), F.bit_xor(F.xxhash64(F.lit(1), *cells))]


def county_revisions(base: DataFrame, typed_updates: DataFrame) -> DataFrame:
    """The distinct rows of every version of every report, with ``valid_from`` and ``valid_to``.

    ``valid_from`` is the delivery's time, NULL for staged rows; ``valid_to`` is that of the next
    version, NULL for the current one.  Staged and delivered rows are dealt out by report together, once;
    the deliveries of a report are then compared where they lie.
    """
    day = F.coalesce(F.datediff("date_updated", F.lit("1970-01-01").cast("date")), F.lit(-(1 << 31)))
    age = F.coalesce(-F.unix_micros("valid_from"), F.lit((1 << 63) - 1))  # staged rows are the oldest
    staged = base.select(*STG_COUNTY_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("_late"))
    late = typed_updates.where(F.col("county_fips").isNotNull()).select(
        *STG_COUNTY_COLUMNS, F.col("delivered_at").alias("valid_from"), F.lit(True).alias("_late"))
    rows = staged.unionByName(late).withColumn("_day", day)
    dealt = deal_out(rows, REPORT, rows.count()).distinct().withColumn("_age", age)

    # Both windows sort alike, so each task sorts its rows once.
    delivery = Window.partitionBy(*REPORT, "_age")
    latest_first = Window.partitionBy(*REPORT).orderBy("_age")
    newer = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    # A delivery equal to the one before it is equal to the version that this one left in place.  Only the
    # last row of a delivery is followed by the one before it, so one row marks each new version.
    compared = dealt.withColumn("_content", F.struct(*[x.over(delivery) for x in _content()]))
    before = F.lead("_content").over(latest_first)
    marked = compared.withColumn("_new", before.isNull() | (before != F.col("_content")))
    return (marked.withColumn("valid_to", F.min(F.when(F.col("_new"), F.col("valid_from"))).over(newer))
            .withColumn("_kept", F.max("_new").over(delivery)).where("_kept").select(*HISTORY_COLUMNS))


def as_known_at(history: DataFrame, moment: Column | None = None) -> DataFrame:
    """The staged county rows as they were known at ``moment`` (default: before any delivery)."""
    known = F.col("valid_from").isNull()
    if moment is None:
        return history.where(known).select(*STG_COUNTY_COLUMNS)
    still = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    return history.where((known | (F.col("valid_from") <= moment)) & still).select(*STG_COUNTY_COLUMNS)


def state_report_vintages(history: DataFrame) -> DataFrame:
    """Per state, report date and moment of change: the means and county count that were then known.

    Each entry adds to the figures from ``valid_from`` on and leaves them at ``valid_to``, so all
    moments come from one running total, in exact arithmetic, instead of a count for each of them.
    """
    entries = history.where(F.col("state").isNotNull())
    measures = [c for c, _ in SUMMARY_MEASURES]
    span = ["state", "date_updated", "valid_from", "valid_to"]
    sums = entries.groupBy(*span).agg(*[F.coalesce(F.sum(M.millionths(c)), F.lit(0)).alias(c) for c in measures], *[
        F.count(c).alias(f"{c}__n") for c in measures], F.lit(0).cast("long").alias("counties"))
    # A county counts once in a version, however many rows the version has.
    counties = entries.select(*span, "county_fips").distinct().groupBy(*span).agg(F.count(F.lit(1)).alias("counties"))
    versions = sums.unionByName(counties, allowMissingColumns=True)
    changed = [*measures, *[f"{c}__n" for c in measures], "counties"]
    ends = F.stack(F.lit(2), "valid_from", F.lit(False), "valid_to", F.lit(True)).alias("moment", "over")
    moments = versions.select("state", "date_updated", *changed, ends).where(~F.col("over") | F.col("moment").isNotNull()).groupBy(
        "state", "date_updated", F.col("moment").alias("valid_from")).agg(*[
            F.sum(F.when(F.col("over"), -F.col(c)).otherwise(F.col(c))).alias(c) for c in changed])
    so_far = Window.partitionBy("state", "date_updated").orderBy(F.col("valid_from").asc_nulls_first())
    known = moments.select("state", "date_updated", "valid_from", *[F.sum(c).over(so_far).alias(c) for c in changed])
    return known.select("state", "date_updated", "valid_from", *[
        F.try_divide(F.col(c).cast("double") / 1000000, F.col(f"{c}__n")).alias(out) for c, out in SUMMARY_MEASURES],
        F.col("counties").alias("county_count"))
