"""Jobs over the listening logs `plays` and `saves (user, track, timestamp)`,
joined where needed with `user_meta`, `track_meta` and `blocked_tracks`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecipes.functions.time import utc_day, utc_hour
from sparkrecipes.operators import aggregates, events, features, joins, ranking, sets, sketches
from sparkrecipes.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- counts


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per track; NULL tracks form one row."""
    return aggregates.value_counts(_t(spark, folder, "plays"), "track")


VALUE_COUNTS_SQL = "SELECT track, count(*)::BIGINT AS n FROM plays GROUP BY track"


def plays_per_track_top(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most played tracks, ranked; ties by track."""
    counts = aggregates.value_counts(_t(spark, folder, "plays").where(F.col("track").isNotNull()), "track")
    return ranking.top_k(counts, "n", k, ties=["track"]).select(F.col("rank").cast("int"), "track", "n")


PLAYS_PER_TRACK_TOP_SQL = """
WITH c AS (SELECT track, count(*)::BIGINT AS n FROM plays WHERE track IS NOT NULL GROUP BY track)
SELECT (row_number() OVER (ORDER BY n DESC, track))::INTEGER AS rank, track, n
FROM c QUALIFY rank <= 100
"""


def top_tracks_per_user(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each user's k most played tracks, ranked; ties by track.

    Plays are counted per (user, track) first; the per-user ranking then
    runs over counts with a window group limit on both sides of the shuffle.
    """
    counts = (
        _t(spark, folder, "plays")
        .where(F.col("track").isNotNull())
        .groupBy("user", "track")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ranking.top_k_per_key(counts, "user", "n", k, ties=["track"]).select(
        "user", F.col("rank").cast("int"), "track", "n"
    )


TOP_TRACKS_PER_USER_SQL = """
WITH c AS (SELECT "user", track, count(*)::BIGINT AS n FROM plays WHERE track IS NOT NULL GROUP BY 1, 2)
SELECT "user", rank, track, n FROM (
  SELECT *, (row_number() OVER (PARTITION BY "user" ORDER BY n DESC, track))::INTEGER AS rank FROM c
) WHERE rank <= 10
"""


def distinct_listeners_per_track(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per track."""
    p = _t(spark, folder, "plays").where(F.col("track").isNotNull())
    return sketches.distinct_by_key(p, "track", "user", "listeners")


DISTINCT_LISTENERS_PER_TRACK_SQL = """
SELECT track, count(DISTINCT "user")::BIGINT AS listeners FROM plays WHERE track IS NOT NULL GROUP BY track
"""


def distinct_listeners_per_track_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per track estimated from per-track HLL sketches."""
    p = _t(spark, folder, "plays").where(F.col("track").isNotNull())
    return sketches.approx_distinct_by_key(p, "track", "user", "listeners", lg_k=12)


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per UTC day."""
    p = _t(spark, folder, "plays").where(F.col("timestamp").isNotNull())
    return sketches.distinct_by_key(p.withColumn("day", utc_day("timestamp")), "day", "user", "users")


DAILY_ACTIVE_USERS_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS day,
       count(DISTINCT "user")::BIGINT AS users
FROM plays WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def daily_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC day estimated from mergeable HLL sketches."""
    p = _t(spark, folder, "plays").where(F.col("timestamp").isNotNull())
    return sketches.approx_distinct_by_key(p.withColumn("day", utc_day("timestamp")), "day", "user", "users")


# ---------------------------------------------------------------- play times


def median_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds on the median play time from counts in value buckets."""
    return sketches.median_bounds(_t(spark, folder, "plays"), "timestamp")


def median_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The exact median play time."""
    return sketches.exact_median(_t(spark, folder, "plays"), "timestamp")


MEDIAN_EXACT_SQL = "SELECT median(\"timestamp\")::DOUBLE AS median FROM plays"


def top_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n latest play times, duplicates kept, ranked."""
    p = _t(spark, folder, "plays").select("timestamp")
    return ranking.top_k(p, "timestamp", n).select(F.col("rank").cast("int"), "timestamp")


TOP_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY "timestamp" DESC))::INTEGER AS rank, "timestamp"
FROM plays WHERE "timestamp" IS NOT NULL QUALIFY rank <= 5
"""


# ---------------------------------------------------------------- joins


def join_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean listener age per track over plays joined to user metadata."""
    return joins.join_mean(
        _t(spark, folder, "plays"), _t(spark, folder, "user_meta"), "user", "track", "age", "mean_age"
    )


def join_mean_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """The same means as `join_mean`, with the per-user metadata copied to
    every executor when its size is within the broadcast bound."""
    return joins.join_mean(
        _t(spark, folder, "plays"), _t(spark, folder, "user_meta"), "user", "track", "age", "mean_age",
        strategy="broadcast",
    )


JOIN_MEAN_SQL = """
SELECT p.track, avg(m.age::DOUBLE) AS mean_age
FROM plays p JOIN user_meta m ON p."user" = m."user"
WHERE p.track IS NOT NULL GROUP BY p.track
"""


def lookup_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean listener age per track, unknown users counting as age 0."""
    return joins.lookup_mean(
        _t(spark, folder, "plays"), _t(spark, folder, "user_meta"), "user", "track", "age", 0.0, "mean_age"
    )


LOOKUP_MEAN_SQL = """
WITH a AS (SELECT "user", max(age) AS age FROM user_meta WHERE age IS NOT NULL GROUP BY "user")
SELECT p.track, avg(coalesce(a.age, 0)::DOUBLE) AS mean_age
FROM plays p LEFT JOIN a ON p."user" = a."user"
WHERE p.track IS NOT NULL GROUP BY p.track
"""


def unknown_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Users who play but have no metadata row, with their plays."""
    return joins.unmatched_keys(_t(spark, folder, "plays"), _t(spark, folder, "user_meta"), "user", "plays")


UNKNOWN_LISTENERS_SQL = """
SELECT "user", count(*)::BIGINT AS plays FROM plays
WHERE "user" NOT IN (SELECT "user" FROM user_meta) GROUP BY "user"
"""


def pairs_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every (saved track, rated item) pair of the same user."""
    return joins.pairs_per_key(_t(spark, folder, "saves"), _t(spark, folder, "ratings"), "user", "track", "item")


PAIRS_PER_KEY_SQL = """
SELECT s."user", s.track, r.item FROM saves s JOIN ratings r ON s."user" = r."user"
"""


def union_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and saves in one table, labelled 'play' and 'save'."""
    cols = ["user", "track", "timestamp"]
    return sets.union_tagged(
        {"play": _t(spark, folder, "plays").select(*cols), "save": _t(spark, folder, "saves").select(*cols)}
    )


UNION_TAGGED_SQL = """
SELECT 'play' AS source, "user", track, "timestamp" FROM plays
UNION ALL
SELECT 'save' AS source, "user", track, "timestamp" FROM saves
"""


def _track_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (track, artist_id) pairs of the track catalogue."""
    return (
        _t(spark, folder, "track_meta")
        .select(F.col("track.id").alias("track"), F.col("track.artist.id").alias("artist_id"))
        .where(F.col("track").isNotNull() & F.col("artist_id").isNotNull())
        .distinct()
    )


def top_artists_by_plays(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most played artists: plays are counted per track, then spread to
    the track's artists, so the join moves one row per track."""
    per_track = aggregates.value_counts(_t(spark, folder, "plays").where(F.col("track").isNotNull()), "track")
    per_artist = joins.weighted_mean_through(
        per_track, _track_artists(spark, folder), "track", "artist_id", "n", None, "n", None
    )
    return ranking.top_k(per_artist, "n", k, ties=["artist_id"]).select(
        F.col("rank").cast("int"), "artist_id", "n"
    )


TOP_ARTISTS_BY_PLAYS_SQL = """
WITH ta AS (SELECT DISTINCT track.id AS track, track.artist.id AS artist_id FROM track_meta
            WHERE track.id IS NOT NULL AND track.artist.id IS NOT NULL),
c AS (SELECT ta.artist_id, count(*)::BIGINT AS n FROM plays p JOIN ta ON p.track = ta.track GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, artist_id))::INTEGER AS rank, artist_id, n
FROM c QUALIFY rank <= 100
"""


def mean_tempo_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tempo of the tracks each user played, a track's tempo being the
    largest known one. Plays are counted per (user, track) before the join."""
    tempo = joins.lookup_values(
        _t(spark, folder, "track_meta").select(F.col("track.id").alias("track"), F.col("audio.tempo").alias("tempo")),
        "track",
        "tempo",
    ).where(F.col("track").isNotNull())
    counts = (
        _t(spark, folder, "plays")
        .where(F.col("track").isNotNull())
        .groupBy("user", "track")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        counts.join(tempo, "track")
        .groupBy("user")
        .agg(F.sum("c").alias("plays"), (F.sum(F.col("c") * F.col("tempo")) / F.sum("c")).alias("mean_tempo"))
    )


MEAN_TEMPO_PER_USER_SQL = """
WITH t AS (SELECT track.id AS track, max(audio.tempo) AS tempo FROM track_meta
           WHERE track.id IS NOT NULL AND audio.tempo IS NOT NULL GROUP BY 1)
SELECT p."user", count(*)::BIGINT AS plays, avg(t.tempo::DOUBLE) AS mean_tempo
FROM plays p JOIN t ON p.track = t.track GROUP BY p."user"
"""


def mean_age_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Mean listener age per artist over plays, track and user metadata.

    Plays become (user, track, count); users with an age turn that into
    (track, plays, age sum); tracks spread those to their artists.
    """
    ages = joins.lookup_values(_t(spark, folder, "user_meta"), "user", "age")
    counts = (
        _t(spark, folder, "plays")
        .where(F.col("track").isNotNull())
        .groupBy("user", "track")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_track = (
        counts.join(ages, "user")
        .groupBy("track")
        .agg(F.sum("c").alias("plays"), F.sum(F.col("c") * F.col("age")).alias("age_sum"))
    )
    return (
        per_track.join(_track_artists(spark, folder), "track")
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("plays"), (F.sum("age_sum") / F.sum("plays")).alias("mean_age"))
    )


MEAN_AGE_PER_ARTIST_SQL = """
WITH ta AS (SELECT DISTINCT track.id AS track, track.artist.id AS artist_id FROM track_meta
            WHERE track.id IS NOT NULL AND track.artist.id IS NOT NULL),
a AS (SELECT "user", max(age) AS age FROM user_meta WHERE age IS NOT NULL GROUP BY "user")
SELECT ta.artist_id, count(*)::BIGINT AS plays, avg(a.age::DOUBLE) AS mean_age
FROM plays p JOIN a ON p."user" = a."user" JOIN ta ON p.track = ta.track
GROUP BY ta.artist_id
"""


def field_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Max, min, mean and population stddev of user age, income and score, one pass."""
    return aggregates.field_stats(_t(spark, folder, "user_meta"), ["age", "income", "score"])


FIELD_STATS_SQL = """
SELECT max(age)::DOUBLE AS age_max, min(age)::DOUBLE AS age_min, avg(age)::DOUBLE AS age_mean,
       stddev_pop(age)::DOUBLE AS age_stddev,
       max(income) AS income_max, min(income) AS income_min, avg(income) AS income_mean,
       stddev_pop(income) AS income_stddev,
       max(score) AS score_max, min(score) AS score_min, avg(score) AS score_mean,
       stddev_pop(score) AS score_stddev
FROM user_meta
"""


# ---------------------------------------------------------------- sequences


def followed_by(spark: SparkSession, folder: str) -> DataFrame:
    """Plays whose immediate successor is a save of the same track within an hour."""
    return events.followed_by(_t(spark, folder, "plays"), _t(spark, folder, "saves"))


FOLLOWED_BY_SQL = """
WITH e AS (
  SELECT "user", track, "timestamp" AS ts, 0 AS k FROM plays WHERE "timestamp" IS NOT NULL AND track IS NOT NULL
  UNION ALL
  SELECT "user", track, "timestamp", 1 FROM saves WHERE "timestamp" IS NOT NULL AND track IS NOT NULL
), n AS (
  SELECT *, lead(ts) OVER w AS nts, lead(k) OVER w AS nk, lead(track) OVER w AS ntrack
  FROM e WINDOW w AS (PARTITION BY "user" ORDER BY ts, k, track)
)
SELECT "user", track, ts AS play_timestamp, nts AS save_timestamp FROM n
WHERE k = 0 AND nk = 1 AND ntrack = track AND nts - ts <= 3600000
"""


def save_conversion_per_track(spark: SparkSession, folder: str) -> DataFrame:
    """Per track: plays, plays converted into a save within an hour, rate."""
    plays = _t(spark, folder, "plays")
    matches = events.followed_by(plays, _t(spark, folder, "saves"))
    return events.conversion_per_item(plays, matches)


SAVE_CONVERSION_PER_TRACK_SQL = f"""
WITH m AS ({FOLLOWED_BY_SQL}),
pc AS (SELECT track, count("timestamp")::BIGINT AS plays FROM plays WHERE track IS NOT NULL GROUP BY track),
mc AS (SELECT track, count(*)::BIGINT AS converted FROM m GROUP BY track)
SELECT pc.track, pc.plays, coalesce(mc.converted, 0)::BIGINT AS converted,
       CASE WHEN pc.plays = 0 THEN NULL ELSE coalesce(mc.converted, 0)::DOUBLE / pc.plays END AS rate
FROM pc LEFT JOIN mc ON pc.track = mc.track
"""


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions split at gaps of an hour or more."""
    return events.sessionize(_t(spark, folder, "plays"))


SESSIONS_SQL = """
WITH p AS (SELECT "user", "timestamp" AS ts FROM plays WHERE "timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 3600000 THEN 1 ELSE 0 END AS b
      FROM p WINDOW w AS (PARTITION BY "user" ORDER BY ts)),
s AS (SELECT *, sum(b) OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT "user", min(ts) AS start, (max(ts) - min(ts))::BIGINT AS duration, count(*)::BIGINT AS n
FROM s GROUP BY "user", sid
"""


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions, written as a table under the session's checkpoint
    folder and read back from there."""
    from sparkrecipes.session import work_folder

    path = work_folder(spark, "sessionize") + "/sessions"
    sessions(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def session_stats_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: sessions, their total duration and mean plays per session."""
    return events.session_stats_per_user(sessions(spark, folder))


SESSION_STATS_PER_USER_SQL = f"""
WITH s AS ({SESSIONS_SQL})
SELECT "user", count(*)::BIGINT AS sessions, sum(duration)::BIGINT AS total_duration,
       sum(n)::DOUBLE / count(*) AS mean_plays
FROM s GROUP BY "user"
"""


def session_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Max, min, sum, count, mean and population stddev of session durations."""
    return aggregates.column_stats(sessions(spark, folder), "duration")


SESSION_DURATION_STATS_SQL = f"""
WITH s AS ({SESSIONS_SQL})
SELECT max(duration)::DOUBLE AS max, min(duration)::DOUBLE AS min, sum(duration)::DOUBLE AS sum,
       count(*)::BIGINT AS count, avg(duration)::DOUBLE AS mean, stddev_pop(duration)::DOUBLE AS stddev
FROM s
"""


# ---------------------------------------------------------------- features


def build_feature_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, a map from UTC hour 'h00'..'h23' to plays in that hour."""
    p = _t(spark, folder, "plays").where(F.col("timestamp").isNotNull())
    label = F.concat(F.lit("h"), F.lpad(utc_hour("timestamp").cast("string"), 2, "0"))
    return features.count_map(p, "user", label, "features")


BUILD_FEATURE_MAPS_SQL = """
SELECT "user", map_from_entries(list(struct_pack(k := h, v := n))) AS features
FROM (
  SELECT "user", 'h' || lpad(CAST(((floor(timestamp / 3600000)::BIGINT % 24) + 24) % 24 AS VARCHAR), 2, '0') AS h,
         count(*)::BIGINT AS n
  FROM plays WHERE timestamp IS NOT NULL GROUP BY ALL
) GROUP BY "user"
"""


# ---------------------------------------------------------------- blocklist


def _blocklist(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "blocked_tracks").select("track")


def _plays3(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "plays").select("user", "track", "timestamp")


def bloom_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of tracks that may be blocked, by a Bloom filter of the blocklist
    (sized for 1,000 keys or more at 1% false positives)."""
    return sets.bloom_semi_join(_plays3(spark, folder), _blocklist(spark, folder), "track", 1000, 0.01)


def bloom_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of tracks surely not blocked, by the same Bloom filter."""
    return sets.bloom_difference(_plays3(spark, folder), _blocklist(spark, folder), "track", 1000, 0.01)


def blocked_plays_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of blocked tracks, by a semi join."""
    return sets.semi_join(_plays3(spark, folder), _blocklist(spark, folder), "track")


BLOCKED_PLAYS_EXACT_SQL = """
SELECT "user", track, "timestamp" FROM plays WHERE track IN (SELECT track FROM blocked_tracks)
"""


def unblocked_plays_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of tracks not blocked (NULL tracks included), by an anti join."""
    return sets.anti_join(_plays3(spark, folder), _blocklist(spark, folder), "track")


UNBLOCKED_PLAYS_EXACT_SQL = """
SELECT "user", track, "timestamp" FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM blocked_tracks b WHERE b.track = p.track)
"""


# ---------------------------------------------------------------- ingest


def ingest_plays(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Whole job: load the raw play files with the fixed schema, set aside
    rows with a NULL, collapse exact repeats and write the clean table
    (under a fresh folder of the checkpoint root unless `work` is given);
    returns the clean table as written."""
    from sparkrecipes.session import work_folder
    from sparkrecipes.sources.ingest import ingest_files
    from sparkrecipes.sources.snapshots import read_latest
    from sparkrecipes.sources.tables import table_path

    work = work or work_folder(spark, "ingest_plays")
    result = ingest_files(spark, table_path(folder, "plays"), f"{work}/clean", f"{work}/quarantine")
    return read_latest(spark, result.clean)


INGEST_PLAYS_SQL = """
SELECT DISTINCT "user", track, "timestamp" FROM plays
WHERE "user" IS NOT NULL AND track IS NOT NULL AND "timestamp" IS NOT NULL
"""


# ---------------------------------------------------------------- retention


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who first listened in a week (from Monday, UTC)
    listened in each later week.

    A user's plays reduce to their distinct weeks before the shuffle, so no
    account is too active for one task.
    """
    plays = _t(spark, folder, "plays").where("user IS NOT NULL AND timestamp IS NOT NULL")
    weeks = plays.groupBy("user").agg(F.collect_set(F.trunc(utc_day("timestamp"), "week")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    after = (F.date_diff("week", "cohort") / 7).cast("int")
    counts = active.groupBy("cohort", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("listeners"))
    # Everybody in a cohort listened in its own week.
    everybody = F.max("listeners").over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("listeners") / everybody)


LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT "user", date_trunc('week', epoch_ms("timestamp"))::DATE AS week FROM plays
           WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT "user", min(week) AS cohort FROM w GROUP BY "user"),
n AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort)
SELECT cohort, ((week - cohort) // 7)::INTEGER AS weeks_after, count(*)::BIGINT AS listeners, count(*) / any_value(users) AS share
FROM w JOIN c USING ("user") JOIN n USING (cohort) GROUP BY ALL
"""
