"""Typing of feed text.

Raw feeds deliver every value as text.  Staging types them in two ways:

* strict: the value must parse, otherwise the whole job fails.  This does not
  depend on the session's ANSI setting: a non-NULL value that does not parse
  raises through ``raise_error``, so a bad record can never turn into a silent
  NULL.
* lenient: anything that does not parse becomes NULL (withheld or malformed
  death counts).

Validation helpers check text exactly as given (no trimming), which is what the
quarantine of late deliveries needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text forms accepted by validation (no surrounding blanks).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: Column | str, data_type: str, what: str) -> Column:
    """Cast text to ``data_type``; a non-NULL value that does not parse fails the job."""
    c = _col(c)
    message = F.concat(F.lit(f"cannot parse {what} as {data_type}: '"), c, F.lit("'"))
    return F.coalesce(
        c.try_cast(data_type),
        F.when(c.isNotNull(), F.raise_error(message)).cast(data_type),
    )


def date_part(c: Column | str) -> Column:
    """The calendar date of ISO text such as ``2022-02-24T00:00:00.000`` (NULL if it does not parse)."""
    c = _col(c)
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def strict_date(c: Column | str, what: str) -> Column:
    """Date part of ISO date or timestamp text; text that is not a valid date fails the job.

    Spark's own date cast reads the leading ``yyyy-mm-dd`` and ignores a time
    part after ``T``; it needs no pattern or regular expression per row.
    """
    c = _col(c)
    message = F.concat(F.lit(f"cannot parse {what} as a date: '"), c, F.lit("'"))
    return F.coalesce(
        c.try_cast("date"),
        F.when(c.isNotNull(), F.raise_error(message)).cast("date"),
    )


def lenient_long(c: Column | str) -> Column:
    """Integer text to long; a fraction rounds half away from zero; anything else NULL."""
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def lenient_double(c: Column | str) -> Column:
    """Decimal text to double; anything else NULL."""
    return _col(c).try_cast("double")


def is_integer_text(c: Column | str) -> Column:
    """Integer text whose value fits a long."""
    return _col(c).rlike(INTEGER_TEXT) & _col(c).try_cast("bigint").isNotNull()


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def is_date_text(c: Column | str) -> Column:
    """ISO date (optionally followed by a time part) that names a real calendar day."""
    c = _col(c)
    return c.rlike(ISO_DATE_PREFIX) & date_part(c).isNotNull()
