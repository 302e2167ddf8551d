"""Late and revised county deliveries: quarantine and merge.

After the full load, county records keep arriving in daily batches: records
for county-weeks that were missing, revised values, and re-deliveries.
``quarantine_county_updates`` sets aside records that cannot be staged;
``merge_county_updates`` upserts the valid ones into the staged county table,
keyed by (county_fips, date_updated), the latest delivery winning.

The merge is a pure function of the base rows and the set of valid updates,
so applying the same batches again, or in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.casts import is_date_text, is_decimal_text, is_integer_text
from epimart.operators.joins import broadcast_if_small
from epimart.plans.models import STG_COUNTY_COLUMNS, type_county_rows
from epimart.sources.feeds import COUNTY_TEXT_COLUMNS, upper_case_names

MERGE_KEY = ("county_fips", "date_updated")
MEASURE_TEXT_COLUMNS = ("covid_inpatient_bed_utilization", "covid_hospital_admissions_per_100k",
                        "covid_cases_per_100k")
MERGED_COLUMNS = (*STG_COUNTY_COLUMNS, "batch_id")


def rejection_reason(df: DataFrame):
    """Why a delivered record cannot be staged, or NULL when it can.

    Text is checked exactly as delivered: surrounding blanks make a number
    invalid.  NULL values other than the FIPS code are valid.
    """
    def bad_number(c: str, check):
        return F.col(c).isNotNull() & ~check(F.col(c))

    number_fault = bad_number("county_population", is_integer_text)
    for c in MEASURE_TEXT_COLUMNS:
        number_fault = number_fault | bad_number(c, is_decimal_text)
    return (F.when(F.col("county_fips").isNull(), "missing_fips")
            .when(F.col("date_updated").isNotNull() & ~is_date_text("date_updated"), "bad_date")
            .when(number_fault, "bad_number"))


def quarantine_county_updates(updates: DataFrame) -> DataFrame:
    """Delivered records that fail validation, unchanged, with the reason."""
    flagged = updates.withColumn("reason", rejection_reason(updates))
    return flagged.where(F.col("reason").isNotNull())


def valid_county_updates(updates: DataFrame) -> DataFrame:
    """Delivered records that pass validation, typed as the staged county rows,
    followed by ``batch_id`` and ``delivered_at``."""
    valid = updates.where(rejection_reason(updates).isNull())
    raw = upper_case_names(valid.select("batch_id", "delivered_at", *COUNTY_TEXT_COLUMNS))
    return type_county_rows(raw, carry=("BATCH_ID", "DELIVERED_AT"))


def latest_deliveries(typed_updates: DataFrame) -> DataFrame:
    """Per key, the distinct rows of its latest delivery (exact repeats once)."""
    distinct_rows = typed_updates.select(*STG_COUNTY_COLUMNS, "batch_id", "delivered_at").distinct()
    newest = F.max("delivered_at").over(Window.partitionBy(*MERGE_KEY))
    return (distinct_rows.withColumn("_newest", newest)
            .where(F.col("delivered_at") == F.col("_newest"))
            .drop("_newest"))


def merge_county_updates(base: DataFrame, typed_updates: DataFrame) -> DataFrame:
    """Staged county rows with valid updates applied, keyed by (county_fips, date_updated).

    A key with updates takes the rows of its latest delivery and drops its base
    rows; other keys keep their base rows, repeats included.  ``batch_id`` is
    the update's batch, NULL for base rows.  The base is anti-joined with the
    updated keys; that side is broadcast only when its size is checked small,
    otherwise both sides shuffle on the key.
    """
    latest = latest_deliveries(typed_updates)
    updated_keys = broadcast_if_small(latest.select(*MERGE_KEY).distinct())
    kept = base.join(updated_keys, list(MERGE_KEY), "left_anti").select(
        *STG_COUNTY_COLUMNS, F.lit(None).cast("bigint").alias("batch_id"))
    return kept.unionByName(latest.select(*MERGED_COLUMNS))
