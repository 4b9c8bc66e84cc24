"""Per-entity feature maps: build a map from grouped values, and merge maps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_map(df: DataFrame, entity: str, bucket: Column, name: str = "features") -> DataFrame:
    """(entity, name): a map from each bucket label to the entity's number of
    rows in it. Rows are counted per (entity, bucket) first, so a map is
    assembled from at most one row per bucket, never from raw rows."""
    counts = df.groupBy(entity, bucket.alias("_k")).agg(F.count(F.lit(1)).alias("_v"))
    return counts.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias(name)
    )


def merge_maps(df: DataFrame, entity: str, maps: str, name: str | None = None) -> DataFrame:
    """(entity, name): per entity, the union of the keys of all its maps, each
    value summed over the maps holding it, NULL values counting as 0. A NULL
    map counts as empty, and an entity with only empty maps gets `{}`.

    Maps are exploded and summed per (entity, key) with partial aggregation,
    so an entity with many rows is pre-merged on every partition.
    """
    name = name or maps
    value_type = dict(df.select(F.map_values(maps).alias("v")).dtypes)["v"].split("<", 1)[1][:-1]
    entries = (
        df.select(entity, F.explode(maps).alias("_k", "_v"))
        .groupBy(entity, "_k")
        .agg(F.sum(F.coalesce("_v", F.lit(0).cast(value_type))).alias("_v"))
    )
    merged = entries.groupBy(entity).agg(F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias(name))
    entities = df.select(entity).distinct()
    empty = F.create_map().cast(f"map<string,{value_type}>")
    return entities.join(merged, entity, "left").select(entity, F.coalesce(F.col(name), empty).alias(name))


def transform_map(df: DataFrame, maps: str, fn: Callable[[Column], Column]) -> DataFrame:
    """`df` with `fn` applied to every value of its maps; keys stay, and so
    do NULL and empty maps."""
    return df.withColumn(maps, F.transform_values(maps, lambda _, value: fn(value)))
