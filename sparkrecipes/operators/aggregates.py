"""Counts, per-key sums and means, and descriptive statistics.

All of these are single `agg` calls, so Spark computes partial aggregates
before the shuffle and a hot key never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.functions.numeric import usable


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows. An empty input gives 0."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "n") -> DataFrame:
    """One row: the number of rows for which `predicate` is true.

    The predicate is applied as a filter, so a simple comparison reaches the
    parquet scan as a pushed filter.
    """
    return df.where(predicate).agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-null values of `col`."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def estimate_distinct(sketch: Column) -> Column:
    """The number of distinct values in a HyperLogLog sketch.

    A sketch that was never merged also uses the order its values came in;
    merging it with itself leaves only what the values determine.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def count_distinct_approx(df: DataFrame, col: str, lg_k: int = 12, name: str = "n") -> DataFrame:
    """One row: a HyperLogLog estimate of the distinct non-null values of `col`.

    `2**lg_k` registers; the default 12 gives about 1.6% standard error. The
    sketch is order-independent and mergeable across partitions.
    """
    return df.agg(estimate_distinct(F.hll_sketch_agg(F.col(col), lg_k)).alias(name))


def total_and_distinct(df: DataFrame, col: str, approx: bool = False, lg_k: int = 12) -> DataFrame:
    """One row, one scan: `total` rows and `distinct` values of `col`."""
    distinct = (
        estimate_distinct(F.hll_sketch_agg(F.col(col), lg_k))
        if approx
        else F.count_distinct(F.col(col))
    )
    return df.agg(F.count(F.lit(1)).alias("total"), distinct.alias("distinct"))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Number of rows per value of `col`; NULL forms its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Sum of the usable (non-null, non-NaN) values per key; NULL when none."""
    v = F.col(value)
    return df.groupBy(key).agg(F.sum(F.when(usable(v), v)).alias(name))


def mean_by_key(df: DataFrame, key: str | Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Mean of the usable (non-null, non-NaN) values per key; NULL when none."""
    v = F.col(value)
    return df.groupBy(key).agg(F.avg(F.when(usable(v), v)).alias(name))


def column_stats(df: DataFrame, value: str) -> DataFrame:
    """One row of max, min, sum, count, mean and population stddev of the
    usable values of `value`; with none, count 0 and NULLs elsewhere."""
    v = F.col(value).cast("double")
    u = F.when(usable(v), v)
    return df.agg(
        F.max(u).alias("max"),
        F.min(u).alias("min"),
        F.sum(u).alias("sum"),
        F.count(u).alias("count"),
        F.avg(u).alias("mean"),
        F.stddev_pop(u).alias("stddev"),
    )


def field_stats(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row, one pass: `<f>_max`, `<f>_min`, `<f>_mean` and `<f>_stddev`
    (population form) of each field as double, NULLs ignored field by field."""
    aggs = []
    for f in fields:
        v = F.col(f).cast("double")
        aggs += [
            F.max(v).alias(f"{f}_max"),
            F.min(v).alias(f"{f}_min"),
            F.avg(v).alias(f"{f}_mean"),
            F.stddev_pop(v).alias(f"{f}_stddev"),
        ]
    return df.agg(*aggs)
