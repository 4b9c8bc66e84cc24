"""Numeric predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(col: str | Column) -> Column:
    """True when a floating-point value is neither NULL nor NaN.

    NaN sorts above every number in Spark and poisons sums and means, so the
    ranking and statistics operators treat it like a missing value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)
