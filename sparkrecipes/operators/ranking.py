"""Arg-max and arg-min rows, global top-k and per-key top-k.

Ties are broken by ascending tie-break columns, so every result is
deterministic. Rows whose ordering value is NULL or NaN are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecipes.functions.numeric import usable


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order_key(value: str, ties: Sequence[str], descending: bool) -> Column:
    v = F.col(value)
    return F.struct((-v if descending else v).alias("v"), *[F.col(t) for t in ties])


def extreme_row_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    value: str,
    ties: Sequence[str] = (),
    highest: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The one row per key with the highest (or lowest) `value`.

    Among equal values the row with the smallest tie-break columns wins.
    Planned as a partial and final `min_by` aggregate: every partition keeps
    one candidate per key before the shuffle, so a hot key costs one row.
    """
    keys = _names(key)
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in keep]), _order_key(value, ties, highest))
    return (
        df.where(usable(value))
        .groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])
    )


def top_k(
    df: DataFrame,
    value: str,
    k: int,
    ties: Sequence[str] = (),
    rank: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """The `k` rows with the largest (or smallest) `value`, numbered 1..k.

    `orderBy(...).limit(k)` plans as a bounded heap per partition and a
    merge of at most k rows per partition; the numbering then runs over
    those k rows only.
    """
    v = F.col(value)
    order = [v.desc() if descending else v.asc()] + [F.col(t).asc() for t in ties]
    top = df.where(usable(value) if dict(df.dtypes)[value] in ("double", "float") else v.isNotNull())
    top = top.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    value: str,
    k: int,
    ties: Sequence[str] = (),
    rank: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Each key's `k` rows with the largest (or smallest) `value`, numbered 1..k.

    A `row_number() <= k` filter lets Spark insert a window group limit on
    both sides of the shuffle, so each partition forwards at most k rows
    per key and a hot key does not flood one task.
    """
    v = F.col(value)
    order = [v.desc() if descending else v.asc()] + [F.col(t).asc() for t in ties]
    w = Window.partitionBy(*_names(key)).orderBy(*order)
    return (
        df.where(usable(value) if dict(df.dtypes)[value] in ("double", "float") else v.isNotNull())
        .withColumn(rank, F.row_number().over(w))
        .where(F.col(rank) <= F.lit(k))
    )
