"""The difference between two deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row whose number of copies differs between `old` and
    `new`, with `old_copies` and `new_copies`. Nulls equal each other.

    Taking away the old copies and adding the new ones turns `old` into
    `new`. Both are read once; copies are counted before the shuffle, so a row
    repeated very often costs one row per partition.
    """
    copies = lambda df, a, b: df.select(*old.columns, F.lit(a).alias("_old"), F.lit(b).alias("_new"))
    return (
        copies(old, 1, 0)
        .union(copies(new, 0, 1))
        .groupBy(*old.columns)
        .agg(F.sum("_old").alias("old_copies"), F.sum("_new").alias("new_copies"))
        .where("old_copies <> new_copies")
    )
