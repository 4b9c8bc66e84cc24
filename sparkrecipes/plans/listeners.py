"""Jobs that write a table about listeners: their profiles, and what their
payments bring each artist."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.functions.numeric import usable
from sparkrecipes.functions.time import utc_day
from sparkrecipes.session import work_folder
from sparkrecipes.sources.tables import read_table


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def listener_profiles(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """One row per user of any table, written to `output_path` (a fresh work
    folder by default).

    Every table is reduced to one row per user before they meet, so rows of
    one never multiply the counts of another.
    """
    rows = F.count(F.lit(1))
    plays = read_table(spark, folder, "plays").select("user", "track", utc_day("timestamp").alias("day"))
    parts = [
        plays.groupBy("user").agg(
            rows.alias("plays"), F.count_distinct("track").alias("tracks"), F.count_distinct("day").alias("active_days")
        ),
        read_table(spark, folder, "saves").groupBy("user").agg(rows.alias("saves")),
        read_table(spark, folder, "ratings")
        .groupBy("user")
        .agg(rows.alias("ratings"), F.avg(F.when(usable("score"), F.col("score"))).alias("mean_score")),
        read_table(spark, folder, "user_meta").groupBy("user").agg(F.max("age").alias("age")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = ["plays", "tracks", "active_days", "saves", "ratings"]
    profiles = together.groupBy("user").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.max("mean_score").alias("mean_score"),
        F.max("age").alias("age"),
    )
    return _written(profiles, output_path or work_folder(spark, "listener_profiles"))


LISTENER_PROFILES_SQL = """
WITH p AS (SELECT "user", count(*) AS plays, count(DISTINCT track) AS tracks,
                  count(DISTINCT epoch_ms("timestamp")::DATE) AS active_days FROM plays GROUP BY 1),
s AS (SELECT "user", count(*) AS saves FROM saves GROUP BY 1),
r AS (SELECT "user", count(*) AS ratings, avg(score) FILTER (NOT isnan(score)) AS mean_score FROM ratings GROUP BY 1),
m AS (SELECT "user", max(age) AS age FROM user_meta GROUP BY 1),
u AS (SELECT "user" FROM p UNION SELECT "user" FROM s UNION SELECT "user" FROM r UNION SELECT "user" FROM m)
SELECT "user", coalesce(plays, 0) AS plays, coalesce(tracks, 0) AS tracks, coalesce(active_days, 0) AS active_days,
       coalesce(saves, 0) AS saves, coalesce(ratings, 0) AS ratings, mean_score, age
FROM u LEFT JOIN p USING ("user") LEFT JOIN s USING ("user") LEFT JOIN r USING ("user") LEFT JOIN m USING ("user")
"""


def artist_payouts(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """What each artist gets a month if every listener's payment of 1.0 is
    split over that listener's own plays, written to `output_path` (a fresh
    work folder by default).

    Plays are reduced to counts per month, user and track before any join.
    """
    plays = read_table(spark, folder, "plays").where("timestamp IS NOT NULL AND track IS NOT NULL")
    month = F.trunc(utc_day("timestamp"), "month").alias("month")
    counted = plays.groupBy(month, "user", "track").agg(F.count(F.lit(1)).alias("n"))
    artists = (
        read_table(spark, folder, "track_meta")
        .select(F.col("track.id").alias("track"), F.col("track.artist.id").alias("artist_id"))
        .where("track IS NOT NULL AND artist_id IS NOT NULL")
        .groupBy("track")
        .agg(F.collect_set("artist_id").alias("artists"))
    )
    paid = counted.join(artists, "track")
    totals = paid.groupBy("month", "user").agg(F.sum("n").alias("total"))
    parts = (
        paid.select("month", "user", F.explode("artists").alias("artist_id"), (F.col("n") / F.size("artists")).alias("part"))
        .groupBy("month", "user", "artist_id")
        .agg(F.sum("part").alias("part"))
    )
    payouts = (
        parts.join(totals, ["month", "user"])
        .groupBy("month", "artist_id")
        .agg(F.count(F.lit(1)).alias("listeners"), F.sum(F.col("part") / F.col("total")).alias("amount"))
    )
    return _written(payouts, output_path or work_folder(spark, "artist_payouts"))


ARTIST_PAYOUTS_SQL = """
WITH a AS (SELECT DISTINCT track.id AS track, track.artist.id AS artist_id FROM track_meta
           WHERE track.id IS NOT NULL AND track.artist.id IS NOT NULL),
k AS (SELECT track, count(*) AS artists FROM a GROUP BY 1),
p AS (SELECT date_trunc('month', epoch_ms("timestamp"))::DATE AS month, "user", track, artists
      FROM plays JOIN k USING (track) WHERE "timestamp" IS NOT NULL),
t AS (SELECT month, "user", count(*) AS total FROM p GROUP BY ALL)
SELECT month, artist_id, count(DISTINCT "user") AS listeners, sum(1.0::DOUBLE / total / artists) AS amount
FROM p JOIN t USING (month, "user") JOIN a USING (track) GROUP BY ALL
"""
