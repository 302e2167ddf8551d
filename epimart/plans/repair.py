"""County reports without a FIPS code, recognised by the feed's other records of the same county."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a county's records have in common.  County names repeat within a state; with these they do not.
SAME_COUNTY = ("state", "county", "health_service_area_number", "county_population")


def find_missing_fips(feed: DataFrame) -> DataFrame:
    """The records without a code, all their columns, and ``candidates`` and ``repaired_fips``.

    ``candidates`` counts the codes that other records of the county carry.  A record takes the code
    if there is one only and no record holds it for the same report date already: the feed sends some
    reports twice, and the complete one stays the only one.  Records that lack one of ``SAME_COUNTY``
    have no candidates.
    """
    coded = F.col("county_fips").isNotNull()

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({f"_{c}": F.trim(c) if c == "county" else F.col(c) for c in SAME_COUNTY})

    key = [f"_{c}" for c in SAME_COUNTY]
    # Distinct codes first: a county's many reports collapse before they meet.
    codes = keyed(feed.where(coded)).select(*key, "county_fips").distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("county_fips").alias("_code"))
    found = keyed(feed.where(~coded)).join(codes, key, "left").drop(*key).withColumns({
        "candidates": F.coalesce("candidates", F.lit(0)), "_code": F.when(F.col("candidates") == 1, F.col("_code"))})
    held = feed.where(coded).select(F.col("county_fips").alias("_code"), "date_updated", F.lit(True).alias("_held")).distinct()
    return found.join(held, ["_code", "date_updated"], "left").select(
        *feed.columns, "candidates", F.when(F.col("_held").isNull(), F.col("_code")).alias("repaired_fips"))


def with_repairs(feed: DataFrame, found: DataFrame) -> DataFrame:
    """Every record of ``feed`` once; those in ``found`` with their repaired code, or none."""
    repaired = found.withColumn("county_fips", F.col("repaired_fips")).select(*feed.columns)
    return feed.where(F.col("county_fips").isNotNull()).unionByName(repaired)
