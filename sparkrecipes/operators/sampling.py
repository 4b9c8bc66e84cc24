"""Weighted random samples per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.operators.ranking import top_k_per_key


def _uniform(*values: Column) -> Column:
    """A number between 0 and 1, both excluded, that only `values` decide."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def weighted_sample(
    rows: DataFrame, group: str, weight: str, copies: str, size: int, seed: int, name: str = "draw"
) -> DataFrame:
    """Up to `size` rows per group, drawn one by one without replacement, with
    their place in the order of draws. Each draw takes a remaining row with a
    chance proportional to its `weight`.

    `rows` are distinct and stand for `copies` equal rows each. Every copy
    waits an exponentially distributed time, shorter for a higher weight, and
    the first to arrive are the sample. The first arrivals of n equal copies
    follow each other after a share 1/n, 1/(n-1), ... of such a time, so no
    more than `size` of them are ever made. Hashes of the row and the seed take
    the place of random numbers: row order changes nothing.
    """
    columns = [c for c in rows.columns if c not in (weight, copies)]
    wait = lambda k: -F.log(_uniform(F.lit(seed), *columns, k)) / (F.col(weight) * (F.col(copies) - k))
    first = F.sequence(F.lit(0), F.least(F.col(copies), F.lit(size)).cast("int") - 1)
    arrivals = F.aggregate(
        first, F.array().cast("array<double>"), lambda at, k: F.concat(at, F.array(F.coalesce(F.try_element_at(at, F.lit(-1)), F.lit(0.0)) + wait(k)))
    )
    waiting = rows.select(*columns, F.posexplode(arrivals).alias("_copy", "_arrival"))
    ties = [*[c for c in columns if c != group], "_copy"]
    drawn = top_k_per_key(waiting, group, "_arrival", size, ties=ties, rank=name, descending=False)
    return drawn.drop("_copy", "_arrival")


def equal_user_weights(rows: DataFrame, keys: Sequence[str], copies: str, weight: str) -> DataFrame:
    """`rows` with a weight that gives every combination of `keys` a total of 1."""
    totals = rows.groupBy(*keys).agg(F.sum(copies).alias("_total"))
    return rows.join(totals, list(keys)).withColumn(weight, 1 / F.col("_total")).drop("_total")
