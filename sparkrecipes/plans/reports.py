"""Reports on listening, from `plays` and `saves (user, track, timestamp)` and
`track_meta`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecipes.functions.time import MS_PER_DAY
from sparkrecipes.operators import events
from sparkrecipes.operators.aggregates import estimate_distinct
from sparkrecipes.operators.ordering import number_rows
from sparkrecipes.operators.ranking import top_k_per_key
from sparkrecipes.operators.sampling import equal_user_weights, weighted_sample
from sparkrecipes.session import work_folder
from sparkrecipes.sources.interim import stored
from sparkrecipes.sources.tables import read_table

# 1970-01-05 was the first Monday of the epoch.
FIRST_MONDAY = 4


def week_of(ms: Column) -> Column:
    """The Monday (UTC) of the week that holds an epoch-millisecond value."""
    day = F.floor(ms / MS_PER_DAY)
    return F.date_from_unix_date((day - F.pmod(day - FIRST_MONDAY, F.lit(7))).cast("int"))


def last_play_before_save(spark: SparkSession, folder: str) -> DataFrame:
    """For every save with a time, the user's latest play of that track up to
    then: how long do listeners take to save a track?"""
    plays, saves = read_table(spark, folder, "plays"), read_table(spark, folder, "saves")
    return events.latest_before(saves, plays, ["user", "track"], "timestamp", "last_play")


LAST_PLAY_BEFORE_SAVE_SQL = """
SELECT s."user", s.track, s.timestamp, p.last_play FROM saves s LEFT JOIN (
  SELECT s."user", s.track, s.timestamp, max(p.timestamp) AS last_play
  FROM (SELECT DISTINCT "user", track, timestamp FROM saves) s
  JOIN plays p ON p."user" = s."user" AND p.track = s.track AND p.timestamp <= s.timestamp GROUP BY ALL
) p ON p."user" = s."user" AND p.track = s.track AND p.timestamp = s.timestamp
WHERE s.timestamp IS NOT NULL
"""


def peak_listeners_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most users listening at the same moment of each day, and the first
    such moment. A user listens from a session's first play to its last."""
    sessions = events.sessionize(read_table(spark, folder, "plays"))
    listening = sessions.select("start", (F.col("start") + F.col("duration")).alias("end"))
    return events.peak_per_day(listening).select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak", "peak_at")


PEAK_LISTENERS_PER_DAY_SQL = """
WITH p AS (SELECT DISTINCT "user", timestamp AS t FROM plays WHERE timestamp IS NOT NULL),
g AS (SELECT *, coalesce(t - lag(t) OVER w >= 3600000, true)::INT AS new FROM p WINDOW w AS (PARTITION BY "user" ORDER BY t)),
n AS (SELECT *, sum(new) OVER (PARTITION BY "user" ORDER BY t) AS s FROM g),
s AS (SELECT min(t) AS a, max(t) AS b FROM n GROUP BY "user", s),
d AS (SELECT a, b, unnest(range(a // 86400000, b // 86400000 + 1)) AS day FROM s),
e AS (SELECT day, greatest(a, day * 86400000) AS t, 1 AS step FROM d
      UNION ALL SELECT day, b + 1, -1 FROM d WHERE b + 1 < (day + 1) * 86400000),
c AS (SELECT day, t, sum(sum(step)) OVER (PARTITION BY day ORDER BY t) AS n FROM e GROUP BY day, t)
SELECT DATE '1970-01-01' + day::INTEGER AS day, n::BIGINT AS peak, t::BIGINT AS peak_at
FROM c QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, t) = 1
"""


def _track_artists(spark: SparkSession, folder: str) -> DataFrame:
    meta = read_table(spark, folder, "track_meta")
    return meta.select(F.col("track.id").alias("track"), F.col("track.artist.id").alias("artist_id")).dropna().distinct()


def plays_rollup(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Plays and estimated distinct listeners by artist, track and week, with
    subtotals. `level` names the finest column of a row; those that a row sums
    up are null. A play counts for each artist of its track.

    Plays are read once, into a sketch of the listeners per track and week;
    every level above merges the stored sketches of the one below it.
    """
    plays = read_table(spark, folder, "plays").dropna(subset=["track", "timestamp"])
    weekly = plays.groupBy("track", week_of(F.col("timestamp")).alias("week")).agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg("user", lg_k).alias("users")
    )
    level = stored(weekly.join(_track_artists(spark, folder), "track"), "plays_rollup")
    report = None
    for name, keys in [("week", ["artist_id", "track", "week"]), ("track", ["artist_id", "track"]), ("artist", ["artist_id"]), ("all", [])]:
        if report is not None:
            merged = level.groupBy(*keys).agg(F.sum("plays").alias("plays"), F.hll_union_agg("users").alias("users"))
            level = stored(merged.where("plays > 0"), "plays_rollup")
        summed = {c: F.lit(None).cast(t) for c, t in (("artist_id", "string"), ("track", "string"), ("week", "date")) if c not in keys}
        rows = level.withColumns({**summed, "level": F.lit(name), "listeners": estimate_distinct(F.col("users"))})
        rows = rows.select("level", "artist_id", "track", "week", "plays", "listeners")
        report = rows if report is None else report.union(rows)
    return report


def track_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every played track's place in the order of plays, and the share of
    tracks with fewer plays in percent."""
    plays = read_table(spark, folder, "plays").where("track is not null")
    counts = plays.groupBy("track").agg(F.count(F.lit(1)).alias("plays"))
    placed = stored(number_rows(counts, [F.col("plays").desc(), "track"]), "track_percentiles")
    total = placed.count()
    # Fewer plays have all tracks after the last one with as many.
    last = placed.groupBy("plays").agg(F.max("position").alias("last"))
    fewer = F.lit(total) - 1 - F.col("last")
    return placed.join(last, "plays").select(
        "track", "plays", (F.col("position") + 1).alias("position"), (100 * fewer / F.lit(total)).alias("percentile")
    )


TRACK_PERCENTILES_SQL = """
WITH c AS (SELECT track, count(*)::BIGINT AS plays FROM plays WHERE track IS NOT NULL GROUP BY track)
SELECT track, plays, row_number() OVER (ORDER BY plays DESC, track) AS position,
       100.0::DOUBLE * (rank() OVER (ORDER BY plays) - 1) / count(*) OVER () AS percentile
FROM c
"""


def weekly_charts(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Each week's most played tracks, with their place in the chart of the
    week before and the number of charts they have been in; written as a table
    and read back."""
    plays = read_table(spark, folder, "plays").dropna(subset=["track", "timestamp"])
    counts = plays.groupBy(week_of(F.col("timestamp")).alias("week"), "track").agg(F.count(F.lit(1)).alias("plays"))
    charts = top_k_per_key(counts, "week", "plays", size, ties=["track"], rank="position")
    history = Window.partitionBy("track").orderBy("week")
    followed = F.lag("week").over(history) == F.date_sub("week", 7)
    path = work_folder(spark, "weekly_charts")
    charts.select(
        "week",
        F.col("position").cast("int").alias("position"),
        "track",
        "plays",
        F.when(followed, F.lag("position").over(history)).cast("int").alias("previous_position"),
        F.row_number().over(history).cast("int").alias("weeks_on_chart"),
    ).write.parquet(path)
    return spark.read.parquet(path)


WEEKLY_CHARTS_SQL = """
WITH c AS (SELECT date_trunc('week', make_timestamp(timestamp * 1000))::DATE AS week, track, count(*)::BIGINT AS plays
           FROM plays WHERE track IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
t AS (SELECT *, (row_number() OVER (PARTITION BY week ORDER BY plays DESC, track))::INTEGER AS position
      FROM c QUALIFY position <= 100)
SELECT t.week, t.position, t.track, t.plays, b.position AS previous_position,
       (SELECT count(*) FROM t e WHERE e.track = t.track AND e.week <= t.week)::INTEGER AS weeks_on_chart
FROM t LEFT JOIN t b ON b.track = t.track AND b.week = t.week - 7
"""


def sample_plays_per_artist(spark: SparkSession, folder: str, size: int = 20, seed: int = 1) -> DataFrame:
    """A random sample of plays per artist in which every listener of the
    artist has the same weight, however often they play."""
    plays = read_table(spark, folder, "plays").where("track is not null")
    counted = plays.groupBy("user", "track", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
    rows = stored(counted.join(_track_artists(spark, folder), "track"), "sample_plays")
    weighted = equal_user_weights(rows, ["artist_id", "user"], "copies", "weight")
    drawn = weighted_sample(weighted, "artist_id", "weight", "copies", size, seed)
    return drawn.select("artist_id", F.col("draw").cast("int").alias("draw"), "user", "track", "timestamp")
