"""Typed values from the raw string fields: counts, flags, creation times, periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation times look like 'Fri Mar 06 15:04:05 +0000 2026'.  The weekday is
# cut off (it is not checked) and the rest is parsed strictly.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"
_CREATED_AT_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"


def to_count(col: Column) -> Column:
    """A decimal count string as bigint; anything unreadable is null."""
    return col.try_cast("bigint")


def to_flag(col: Column) -> Column:
    """'True' and 'False' as booleans; anything else is null."""
    return F.when(col == "True", F.lit(True)).when(col == "False", F.lit(False))


def parse_created_at(col: Column) -> Column:
    """Parse a creation time to a UTC timestamp; any other form gives null."""
    parsed = F.try_to_timestamp(F.substring(col, 5, 64), F.lit(CREATED_AT_PATTERN))
    return F.when(col.rlike(_CREATED_AT_SHAPE), parsed)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``; the key of an hourly batch."""
    return F.date_trunc("hour", ts)


def score_bucket(score: Column) -> Column:
    """Map a sentiment score onto the eleven served buckets -5..5.

    Thresholds are uneven on purpose: 0.2 gives 2 but -0.2 gives -1.  Null and
    NaN give null.
    """
    s = score
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int"))
        .when(s >= 0.8, 5).when(s >= 0.6, 4).when(s >= 0.4, 3).when(s >= 0.2, 2)
        .when(s > 0, 1).when(s == 0, 0)
        .when(s >= -0.2, -1).when(s >= -0.4, -2).when(s >= -0.6, -3).when(s >= -0.8, -4)
        .otherwise(-5)
        .cast("int")
    )
