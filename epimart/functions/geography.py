"""State codes, names and postal abbreviations.

The census feed identifies states by two-digit FIPS code; the deaths feed and
the county feed use state names; the state map needs postal abbreviations.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 states, the District of Columbia and Puerto Rico:
# (two-digit FIPS code, standard name, postal abbreviation), in FIPS order.
STATES = (
    ("01", "Alabama", "AL"),
    ("02", "Alaska", "AK"),
    ("04", "Arizona", "AZ"),
    ("05", "Arkansas", "AR"),
    ("06", "California", "CA"),
    ("08", "Colorado", "CO"),
    ("09", "Connecticut", "CT"),
    ("10", "Delaware", "DE"),
    ("11", "District of Columbia", "DC"),
    ("12", "Florida", "FL"),
    ("13", "Georgia", "GA"),
    ("15", "Hawaii", "HI"),
    ("16", "Idaho", "ID"),
    ("17", "Illinois", "IL"),
    ("18", "Indiana", "IN"),
    ("19", "Iowa", "IA"),
    ("20", "Kansas", "KS"),
    ("21", "Kentucky", "KY"),
    ("22", "Louisiana", "LA"),
    ("23", "Maine", "ME"),
    ("24", "Maryland", "MD"),
    ("25", "Massachusetts", "MA"),
    ("26", "Michigan", "MI"),
    ("27", "Minnesota", "MN"),
    ("28", "Mississippi", "MS"),
    ("29", "Missouri", "MO"),
    ("30", "Montana", "MT"),
    ("31", "Nebraska", "NE"),
    ("32", "Nevada", "NV"),
    ("33", "New Hampshire", "NH"),
    ("34", "New Jersey", "NJ"),
    ("35", "New Mexico", "NM"),
    ("36", "New York", "NY"),
    ("37", "North Carolina", "NC"),
    ("38", "North Dakota", "ND"),
    ("39", "Ohio", "OH"),
    ("40", "Oklahoma", "OK"),
    ("41", "Oregon", "OR"),
    ("42", "Pennsylvania", "PA"),
    ("44", "Rhode Island", "RI"),
    ("45", "South Carolina", "SC"),
    ("46", "South Dakota", "SD"),
    ("47", "Tennessee", "TN"),
    ("48", "Texas", "TX"),
    ("49", "Utah", "UT"),
    ("50", "Vermont", "VT"),
    ("51", "Virginia", "VA"),
    ("53", "Washington", "WA"),
    ("54", "West Virginia", "WV"),
    ("55", "Wisconsin", "WI"),
    ("56", "Wyoming", "WY"),
    ("72", "Puerto Rico", "PR"),
)


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(pairs)])


def state_name(state_fips: Column | str) -> Column:
    """Standard name of a two-digit state code; NULL for any other code.

    A literal map: constant folding turns it into one map lookup per row, with
    no join and no shuffle.
    """
    c = F.col(state_fips) if isinstance(state_fips, str) else state_fips
    return F.try_element_at(_literal_map((code, name) for code, name, _ in STATES), c)


def postal_code(name: Column | str) -> Column:
    """Postal abbreviation of an exact state name; NULL for other places."""
    c = F.col(name) if isinstance(name, str) else name
    return F.try_element_at(_literal_map((nm, abbr) for _, nm, abbr in STATES), c)


def county_key(state_fips: Column | str, county: Column | str) -> Column:
    """County FIPS code: state code followed directly by county code; NULL if a part is NULL."""
    s = F.col(state_fips) if isinstance(state_fips, str) else state_fips
    c = F.col(county) if isinstance(county, str) else county
    return F.concat(s, c)
