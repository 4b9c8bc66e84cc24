"""Recommendations from sets that overlap: who saved the same, saved what else?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecipes.operators.joins import MAX_KEY_ROWS_PER_TASK, spread_join
from sparkrecipes.operators.ordering import number_rows
from sparkrecipes.operators.ranking import top_k_per_key
from sparkrecipes.sources.interim import stored


def overlapping_items(saved: DataFrame, user: str, item: str, max_key_rows: int = MAX_KEY_ROWS_PER_TASK) -> DataFrame:
    """`item, near, overlap, place` for distinct `saved (user, item)` rows: the
    other items with a common user, by the share of users who have both among
    those who have one, highest first.

    Pairs that can't lead anyone to `near` are skipped: an item with a single
    user is never a start, and neither is one whose users all have `near`.
    """
    users = saved.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    sized = stored(saved.join(users, item), "overlap")
    start = sized.where("n > 1").select(user, F.col(item).alias("item"), F.col("n").alias("a"))
    near = sized.select(user, F.col(item).alias("near"), F.col("n").alias("b"))
    common = (
        spread_join(start, near, user, max_key_rows)
        .where("item <> near")
        .groupBy("item", "near")
        .agg(F.count(F.lit(1)).alias("both"), F.first("a").alias("a"), F.first("b").alias("b"))
        .where("both < a")
    )
    overlap = F.col("both") / (F.col("a") + F.col("b") - F.col("both"))
    by_overlap = Window.partitionBy("item").orderBy(F.col("overlap").desc(), "near")
    return common.select("item", "near", overlap.alias("overlap")).withColumn("place", F.row_number().over(by_overlap))


def recommend_by_overlap(
    saves: DataFrame, user: str, item: str, k: int = 10, depth: int = 50, max_key_rows: int = MAX_KEY_ROWS_PER_TASK
) -> DataFrame:
    """`user, rank, item, score`: the `k` items per user with the highest
    overlap with any item the user has, leaving out those the user has. Equal
    scores go by item. Repeated rows count once, rows with nulls not at all.

    The first `depth` neighbours of each item are tried first. The rest of a
    list is opened only for users whose `k`-th score so far it could still
    reach, and only down to that score, so the result is exact while most of
    the long lists stay closed.

    Pairs of items are many more than items, so they are made of the items'
    numbers in sorted order, which take less room and break ties alike.
    """
    named = stored(saves.dropna(subset=[user, item]).select(user, item).distinct(), "overlap")
    numbers = stored(number_rows(named.select(F.col(item).alias("_name")).distinct(), ["_name"], name="_number"), "overlap")
    saved = named.join(numbers, F.col(item) == F.col("_name")).select(user, F.col("_number").alias(item))
    saved = stored(saved, "overlap")
    near = stored(overlapping_items(saved, user, item, max_key_rows), "overlap")
    start = saved.withColumnRenamed(item, "item")

    def best(found: DataFrame) -> DataFrame:
        scores = found.groupBy(user, F.col("near").alias(item)).agg(F.max("overlap").alias("score"))
        return top_k_per_key(scores.join(saved, [user, item], "left_anti"), user, "score", k, ties=[item])

    first = stored(best(start.join(near.where(F.col("place") <= depth), "item")), "overlap")
    least = first.where(F.col("rank") == k).select(user, F.col("score").alias("least"))
    onward = near.where(F.col("place") == depth + 1).select("item", F.col("overlap").alias("most"))
    reach = F.coalesce("least", F.lit(0.0))
    open_ = start.join(onward, "item").join(least, user, "left").where(F.col("most") >= reach).select(user, "item", reach.alias("least"))
    rest = open_.join(near.where(F.col("place") > depth), "item").where(F.col("overlap") >= F.col("least"))
    known = first.select(user, F.col(item).alias("near"), F.col("score").alias("overlap"))
    top = best(rest.select(user, "near", "overlap").union(known))
    return top.join(numbers, F.col(item) == F.col("_number")).select(
        user, F.col("rank").cast("int").alias("rank"), F.col("_name").alias(item), "score"
    )
