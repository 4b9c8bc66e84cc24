"""Calendar arithmetic on epoch-millisecond columns.

Computed with integer arithmetic rather than timestamp functions, so the
result is UTC whatever the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch-millisecond value."""
    return F.pmod(F.floor(_col(ms) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def time_bucket(ms: str | Column, width_ms: int) -> Column:
    """Index of the `width_ms`-wide time slice holding an epoch-millisecond value."""
    return F.floor(_col(ms) / F.lit(width_ms)).cast("bigint")
