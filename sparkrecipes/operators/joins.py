"""Enrichment joins of an event log with per-user metadata.

Events are first reduced to one row per (user, group) with a count, and
metadata to one row per user, before anything is joined. The join then
moves aggregates instead of raw events, a hot user contributes one row per
group it touches, and the metadata side has a unique key so nothing is
multiplied twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.session import checkpoint_root


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# Largest number of rows a side may have to be copied to every executor.
# A row here is a key and two numbers, so a million rows is tens of MB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows, else
    `df` unchanged so the join shuffles both sides.

    The rows are counted first, so an unexpectedly large side is never
    copied to every executor.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_mean(
    events: DataFrame,
    meta: DataFrame,
    key: str,
    group: str,
    value: str,
    name: str = "mean",
    strategy: str = "shuffle",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Mean of `value` per `group` over every (event, metadata row) pair with
    equal `key`: an inner join, weighted by events, that drops unknown keys.

    Repeated metadata rows of a key multiply its events, as a join does; the
    mean runs over the non-null values of the pairs.

    `strategy="shuffle"` leaves the join to the planner (adaptive execution
    still turns it into a broadcast when the runtime size allows);
    `strategy="broadcast"` replicates the per-key metadata to every executor
    when it has at most `max_broadcast_rows` rows, so the event side is
    joined where it lies, and falls back to the shuffle join beyond that.
    """
    if strategy not in ("shuffle", "broadcast"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    ev = events.where(F.col(group).isNotNull()).groupBy(key, group).agg(F.count(F.lit(1)).alias("_c"))
    v = F.col(value).cast("double")
    m = meta.groupBy(key).agg(F.sum(v).alias("_sum"), F.count(v).alias("_cnt"))
    if strategy == "broadcast":
        m = broadcast_if_bounded(m, max_broadcast_rows)
    return (
        ev.join(m, key, "inner")
        .groupBy(group)
        .agg(
            F.try_divide(
                F.sum(F.col("_c") * F.col("_sum")), F.sum(F.col("_c") * F.col("_cnt"))
            ).alias(name)
        )
    )


def lookup_values(meta: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key: the largest non-null `value`, so that a key with
    several metadata rows still has a single, deterministic value."""
    return meta.where(F.col(value).isNotNull()).groupBy(key).agg(F.max(value).alias(value))


def lookup_mean(
    events: DataFrame,
    meta: DataFrame,
    key: str,
    group: str,
    value: str,
    default: float = 0.0,
    name: str = "mean",
) -> DataFrame:
    """Mean of `value` per `group`, looking each event's key up in `meta` and
    using `default` for keys without a value: a left join, weighted by events."""
    ev = events.where(F.col(group).isNotNull()).groupBy(key, group).agg(F.count(F.lit(1)).alias("_c"))
    looked = ev.join(lookup_values(meta, key, value), key, "left")
    v = F.coalesce(F.col(value).cast("double"), F.lit(float(default)))
    return looked.groupBy(group).agg((F.sum(F.col("_c") * v) / F.sum("_c")).alias(name))


# Rows that one join task takes of either side of a key, so a task makes at
# most the square of it in pairs.
MAX_KEY_ROWS_PER_TASK = 10_000


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_key_rows: int = MAX_KEY_ROWS_PER_TASK,
) -> DataFrame:
    """Inner equi-join on `key` for joins whose output grows with the product
    of the two sides of a key; splits large keys over several tasks.

    Where a side of a key has more than `max_key_rows` rows, the pairs of the
    key form a grid: its left rows are cut into parts, its right rows too, and
    every left part meets every right part in a task of its own. A hash of the
    whole row picks the part, so a retried task rebuilds the same split. The
    result is the plain join's, row for row. Only keys with such a side are
    listed, at most one per `max_key_rows` rows, and that list is broadcast
    only within the broadcast bound.
    """

    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))

    def parts(n: str) -> Column:
        return F.ceil(F.col(n) / F.lit(max_key_rows)).cast("int")

    # Stored once in the checkpoint folder: the size check and both sides
    # then read the few split keys instead of recounting.
    large = (
        sizes(left, "_l")
        .join(sizes(right, "_r"), key)
        .where((F.col("_l") > max_key_rows) | (F.col("_r") > max_key_rows))
        .select(key, parts("_l").alias("_rows"), parts("_r").alias("_columns"))
    )
    checkpoint_root(left.sparkSession)
    large = broadcast_if_bounded(large.checkpoint())

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        count = lambda c: F.coalesce(F.col(c), F.lit(1))
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        return df.join(large, key, "left").select(
            *df.columns,
            F.pmod(row_hash, count(own).cast("long")).cast("int").alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0), count(other) - 1)).alias(f"{other}_part"),
        )

    places = ["_rows_part", "_columns_part"]
    return dealt(left, "_rows", "_columns").join(dealt(right, "_columns", "_rows"), [key, *places]).drop(*places)


def pairs_per_key(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
    max_key_rows: int = MAX_KEY_ROWS_PER_TASK,
) -> DataFrame:
    """Every (left, right) pair with equal `key`: a many-to-many equi-join.

    The output is the product of the group sizes by definition; a large key
    is split over several tasks by `spread_join`.
    """
    return spread_join(left.select(key, left_value), right.select(key, right_value), key, max_key_rows)


def unmatched_keys(events: DataFrame, meta: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Keys of `events` absent from `meta`, with their number of events.

    Events are counted per key before the anti join, so only one row per key
    is shuffled against the metadata keys.
    """
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.join(meta.select(key).distinct(), key, "left_anti")


def weighted_mean_through(
    counts: DataFrame,
    mapping: DataFrame,
    join_keys: str | Sequence[str],
    group: str,
    weight: str,
    value: str | None,
    count_name: str,
    mean_name: str | None,
) -> DataFrame:
    """Re-key pre-aggregated `counts` through `mapping` and aggregate per `group`.

    `counts` holds a `weight` (a number of events) and optionally a weighted
    `value` sum per join key; every mapping row of a key receives the whole
    weight, so a row mapped to two groups counts once in each.
    """
    joined = counts.join(mapping, _names(join_keys), "inner")
    aggs = [F.sum(weight).alias(count_name)]
    if value is not None and mean_name is not None:
        aggs.append((F.sum(value) / F.sum(weight)).alias(mean_name))
    return joined.groupBy(group).agg(*aggs)
