"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlens.functions.columns import col

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def day_number(d) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(col(d))


def week_start(d) -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    return F.date_trunc("week", col(d)).cast("date")
