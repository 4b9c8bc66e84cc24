"""Distinct values, tagged unions, exact and Bloom-filtered semi and anti joins."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.functions.bloom import bit_positions, bloom_size, might_contain


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of `col`, NULL included once if present."""
    return df.select(col).distinct()


def union_tagged(sources: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Bag union of several inputs, each row labelled with its source name."""
    out = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias(tag), *df.columns)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_tagged needs at least one input")
    return out


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of `left` whose `key` occurs in `right`; right repeats do not
    multiply and NULL keys never match."""
    return left.join(right.select(key).distinct(), key, "left_semi").select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of `left` whose `key` does not occur in `right`; rows with a NULL
    key are kept, since they equal nothing."""
    return left.join(right.select(key).distinct(), key, "left_anti").select(*left.columns)


# Bits of one filter (8 KB). A larger key set gets more filters, not larger ones.
FILTER_BITS = 1 << 16
# Filters are copied to every executor up to this many (64 MB).
MAX_BROADCAST_FILTERS = 1 << 13


@dataclass(frozen=True)
class BloomFilters:
    """Built filters, one row each: `_part int, _bits array<bigint>`. A key
    belongs to the filter that its hash names."""

    rows: DataFrame
    parts: int
    num_hashes: int


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(-1), key), F.lit(parts)).cast("int")


def build_bloom_filters(df: DataFrame, key: str, expected_items: int = 1000, fpp: float = 0.01) -> BloomFilters:
    """Bloom filters over the distinct non-null values of `key`.

    There are enough filters for the larger of `expected_items` and the
    actual number of distinct keys (one count over the small side), so the
    false-positive rate holds for any number of keys.

    The bits are set with `bit_or` per 64-bit word, aggregated partially on
    every partition, and gathered into one array per filter, whose size is
    fixed.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("k")).distinct()
    bits, hashes = bloom_size(max(expected_items, keys.count()), fpp)
    parts = math.ceil(bits / FILTER_BITS)
    words = FILTER_BITS // 64
    positions = keys.select(
        _part(F.col("k"), parts).alias("_part"), F.explode(F.array(*bit_positions(F.col("k"), FILTER_BITS, hashes))).alias("p")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 64).cast("int"))
    set_words = positions.select("_part", F.floor(F.col("p") / 64).cast("int").alias("w"), bit.alias("b"))
    no_words = df.sparkSession.range(parts * words).select(
        F.floor(F.col("id") / words).cast("int").alias("_part"), (F.col("id") % words).cast("int").alias("w"), F.lit(0).cast("bigint").alias("b")
    )
    rows = (
        set_words.union(no_words)
        .groupBy("_part", "w")
        .agg(F.bit_or("b").alias("b"))
        .groupBy("_part")
        .agg(F.sort_array(F.collect_list(F.struct("w", "b"))).alias("ws"))
        .select("_part", F.transform("ws", lambda x: x["b"]).alias("_bits"))
    )
    return BloomFilters(rows, parts, hashes)


def _probe(left: DataFrame, filters: BloomFilters, key: str, how: str) -> DataFrame:
    k = F.col(key).cast("string")
    held = might_contain(F.col("_bits"), k, FILTER_BITS, filters.num_hashes)
    rows = F.broadcast(filters.rows) if filters.parts <= MAX_BROADCAST_FILTERS else filters.rows
    return left.join(rows, (_part(k, filters.parts) == F.col("_part")) & held, how)


def bloom_semi_join(
    left: DataFrame, right: DataFrame, key: str, expected_items: int = 1000, fpp: float = 0.01,
    exact: bool = False,
) -> DataFrame:
    """Rows of `left` whose `key` may be in `right`: every true member is kept,
    plus the rows of roughly `fpp` of the other distinct keys. With
    `exact=True` the candidates are confirmed by a semi join."""
    out = _probe(left, build_bloom_filters(right, key, expected_items, fpp), key, "left_semi")
    return semi_join(out, right, key) if exact else out


def bloom_difference(
    left: DataFrame, right: DataFrame, key: str, expected_items: int = 1000, fpp: float = 0.01,
    exact: bool = False,
) -> DataFrame:
    """Rows of `left` whose `key` is surely not in `right` (NULL keys
    included): the complement of `bloom_semi_join` with the same filters.
    With `exact=True` the filtered-out candidates that an anti join clears
    are added back."""
    filters = build_bloom_filters(right, key, expected_items, fpp)
    out = _probe(left, filters, key, "left_anti")
    if exact:
        out = out.unionByName(anti_join(_probe(left, filters, key, "left_semi"), right, key))
    return out
