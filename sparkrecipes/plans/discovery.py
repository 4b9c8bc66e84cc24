"""What to play next: recommendations, followers and groups of similar tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.operators.events import HOUR_MS, with_next
from sparkrecipes.operators.groups import learn_groups, place_in_groups
from sparkrecipes.operators.overlap import recommend_by_overlap
from sparkrecipes.operators.ranking import top_k_per_key
from sparkrecipes.operators.vectors import usable_vectors
from sparkrecipes.plans.audio import VECTOR_LENGTH
from sparkrecipes.session import work_folder
from sparkrecipes.sources.tables import read_table


def _blocked(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blocked_tracks").select("track").distinct()


def recommend_tracks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every user `k` new tracks, from what other users with the same
    saved tracks have saved; written as a table and read back."""
    saves = read_table(spark, folder, "saves").select("user", "track")
    path = work_folder(spark, "recommend_tracks")
    recommend_by_overlap(saves.join(_blocked(spark, folder), "track", "left_anti"), "user", "track", k).write.parquet(path)
    return spark.read.parquet(path)


RECOMMEND_TRACKS_SQL = """
WITH s AS (SELECT DISTINCT "user", track FROM saves ANTI JOIN blocked_tracks USING (track)
           WHERE "user" IS NOT NULL AND track IS NOT NULL),
n AS (SELECT track, count(*) AS n FROM s GROUP BY track),
b AS (SELECT a.track AS x, b.track AS y, count(*) AS common FROM s a JOIN s b ON a."user" = b."user" AND a.track <> b.track GROUP BY ALL),
o AS (SELECT x, y, common / (nx.n + ny.n - common) AS overlap FROM b JOIN n nx ON nx.track = x JOIN n ny ON ny.track = y),
c AS (SELECT s."user", y AS track, max(overlap) AS score FROM s JOIN o ON o.x = s.track GROUP BY ALL)
SELECT "user", (row_number() OVER (PARTITION BY "user" ORDER BY score DESC, track))::INTEGER AS rank, track, score
FROM c ANTI JOIN s USING ("user", track) QUALIFY rank <= 10
"""


def next_tracks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every track the `k` tracks that most often follow it within an
    hour, and their share of all that do; written as a table and read back.
    A track doesn't follow itself, and blocked tracks follow none."""
    plays = read_table(spark, folder, "plays").dropna(subset=["track", "timestamp"])
    pairs = (
        with_next(plays, "user", ["timestamp", "track"], distinct=True)
        .where(F.col("next.timestamp") - F.col("timestamp") < HOUR_MS)
        .select("track", F.col("next.track").alias("next_track"))
        .where("track <> next_track")
        .groupBy("track", "next_track")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    pairs = pairs.join(_blocked(spark, folder).withColumnRenamed("track", "next_track"), "next_track", "left_anti")
    totals = pairs.groupBy("track").agg(F.sum("times").alias("all"))
    best = top_k_per_key(pairs, "track", "times", k, ties=["next_track"]).join(totals, "track")
    path = work_folder(spark, "next_tracks")
    best.select(
        "track", F.col("rank").cast("int").alias("rank"), "next_track", "times", (F.col("times") / F.col("all")).alias("share")
    ).write.parquet(path)
    return spark.read.parquet(path)


NEXT_TRACKS_SQL = """
WITH p AS (SELECT DISTINCT "user", track, timestamp FROM plays WHERE track IS NOT NULL AND timestamp IS NOT NULL),
f AS (SELECT track, timestamp, lead(track) OVER w AS next_track, lead(timestamp) OVER w AS later
      FROM p WINDOW w AS (PARTITION BY "user" ORDER BY timestamp, track)),
c AS (SELECT track, next_track, count(*)::BIGINT AS times FROM f
      ANTI JOIN (SELECT track AS next_track FROM blocked_tracks) b USING (next_track)
      WHERE later - timestamp < 3600000 AND track <> next_track GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY track ORDER BY times DESC, next_track))::INTEGER AS rank,
             times / sum(times) OVER (PARTITION BY track) AS share FROM c)
SELECT track, rank, next_track, times, share FROM r WHERE rank <= 10
"""


def sound_groups(spark: SparkSession, folder: str, k: int = 40, model: str | None = None) -> DataFrame:
    """Every track with a usable audio vector in one of `k` groups of similar
    sound. The groups are learned and stored at `model` first, a new path, by
    which `place_in_groups` places tracks that come later."""
    finite = F.forall("vec", lambda x: F.abs(x) < float("inf"))
    tracks = usable_vectors(read_table(spark, folder, "track_vectors"), "track", "vec", VECTOR_LENGTH).where(finite)
    model = model or work_folder(spark, "sound_groups")
    learn_groups(tracks, "vec", k, model)
    return place_in_groups(tracks.select("track", "vec"), "vec", model, "sound_group").select("track", "sound_group")
