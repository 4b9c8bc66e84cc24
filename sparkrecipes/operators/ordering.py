"""Consecutive numbers for sorted rows, without one task that sorts them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecipes.sources.interim import stored


def number_rows(
    df: DataFrame, by: Sequence[Column | str], within: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """`df` with each row's place in the order of `by`, from 0. With `within`
    every combination of those columns, nulls included, is numbered on its own.
    Rows equal in `by` follow each other in any order.

    Rows are dealt out by ranges of the order and each range is numbered by
    itself. Only a group's later ranges need the number of rows before them,
    which makes one row a range at most, so that table is broadcast. A group
    with most of all rows, and many rows equal in `by`, spread over ranges.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in by]
    dealt = stored(
        df.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*within, *order, "_row")
        .withColumn("_range", F.spark_partition_id()),
        "ordering",
    )
    groups = [F.col(c).alias(f"_group_{i}") for i, c in enumerate(within)]
    keys = [f"_group_{i}" for i in range(len(within))]
    sizes = dealt.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*keys, F.col("_range").alias("_later"), F.sum("_n").over(earlier).alias("_before"))
    same = dealt["_range"] == F.col("_later")
    for column, key in zip(within, keys):
        same &= dealt[column].eqNullSafe(F.col(key))
    place = F.row_number().over(Window.partitionBy(*within, "_range").orderBy(*order, "_row")) - 1
    return (
        dealt.withColumn("_place", place)
        .join(F.broadcast(before.where("_before > 0")), same, "left")
        .select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_place")).alias(name))
    )
