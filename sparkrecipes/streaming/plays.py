"""Incremental jobs over a stream of play rows (and save rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.functions.time import MS_PER_DAY, time_bucket, utc_day
from sparkrecipes.operators import events, ranking
from sparkrecipes.operators.aggregates import estimate_distinct
from sparkrecipes.session import work_folder
from sparkrecipes.sources.tables import SCHEMAS, table_path
from sparkrecipes.streaming.common import BATCH, file_stream, read_deltas, run_until_caught_up, write_delta


def _plays_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, table_path(folder, "plays"), SCHEMAS["plays"], max_files)


# ---------------------------------------------------------------- counts


def read_play_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current plays per track: the per-batch counts summed."""
    return read_deltas(spark, table, "track string, n bigint").groupBy("track").agg(
        F.sum("n").cast("bigint").alias("n")
    )


def stream_play_counts(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running plays per track (NULL tracks as one row), kept as per-batch
    counts; returns the current totals once the available input is in."""
    work = work or work_folder(spark, "stream_play_counts")
    table = f"{work}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch.groupBy("track").agg(F.count(F.lit(1)).alias("n")), table, batch_id)

    run_until_caught_up(_plays_stream(spark, folder, max_files_per_trigger), handle, f"{work}/checkpoint")
    return read_play_counts(spark, table)


def stream_top_tracks(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None,
    k: int = 100,
) -> DataFrame:
    """The k most played non-null tracks, from the running play counts."""
    counts = stream_play_counts(spark, folder, work or work_folder(spark, "stream_top_tracks"), max_files_per_trigger)
    return ranking.top_k(counts.where(F.col("track").isNotNull()), "n", k, ties=["track"]).select(
        F.col("rank").cast("int"), "track", "n"
    )


# ---------------------------------------------------------------- sketches


def read_daily_users(spark: SparkSession, table: str) -> DataFrame:
    """Estimated distinct users per day: the per-batch HLL sketches unioned."""
    d = read_deltas(spark, table, "day date, sketch binary")
    return d.groupBy("day").agg(estimate_distinct(F.hll_union_agg("sketch", True)).alias("users"))


def stream_daily_active_users_approx(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None,
    lg_k: int = 12,
) -> DataFrame:
    """Distinct users per UTC day, kept as one HLL sketch per day and batch.

    Sketches union exactly, so a late row updates its own day and the
    estimate does not depend on order or batching.
    """
    work = work or work_folder(spark, "stream_daily_active_users_approx")
    table = f"{work}/sketches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = batch.where(F.col("timestamp").isNotNull()).groupBy(utc_day("timestamp").alias("day"))
        write_delta(d.agg(F.hll_sketch_agg("user", lg_k).alias("sketch")), table, batch_id)

    run_until_caught_up(_plays_stream(spark, folder, max_files_per_trigger), handle, f"{work}/checkpoint")
    return read_daily_users(spark, table)


# ---------------------------------------------------------------- sessions


def read_sessions(spark: SparkSession, table: str, gap_ms: int = events.HOUR_MS) -> DataFrame:
    """Current sessions: every batch's session intervals merged per user."""
    d = read_deltas(spark, table, "user string, start bigint, end bigint, n bigint")
    merged = events.merge_intervals(d.select("user", "start", "end", "n"), "user", gap_ms)
    return merged.select("user", "start", (F.col("end") - F.col("start")).alias("duration"), "n")


def stream_sessions(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None,
    gap_ms: int = events.HOUR_MS,
) -> DataFrame:
    """Listening sessions maintained as plays arrive, late plays included.

    Each batch's plays are sessionized on their own and stored as intervals
    (user, start, end, n). Because sessions of a union are the merge of the
    sessions of its parts, merging all stored intervals gives exactly the
    sessions of every play read so far: a late play extends or joins
    sessions as the batch job would, and no state is kept in memory.
    """
    work = work or work_folder(spark, "stream_sessions")
    table = f"{work}/intervals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = events.sessionize(batch, "user", "timestamp", gap_ms)
        write_delta(s.select("user", "start", (F.col("start") + F.col("duration")).alias("end"), "n"), table, batch_id)

    run_until_caught_up(_plays_stream(spark, folder, max_files_per_trigger), handle, f"{work}/checkpoint")
    return read_sessions(spark, table, gap_ms)


# ---------------------------------------------------------------- play then save


def read_followed_by(spark: SparkSession, table: str) -> DataFrame:
    """Current matches: for every (user, day slice), the rows of the latest
    batch that recomputed it (a slice's marker row holds no match)."""
    d = read_deltas(
        spark, table, "user string, slice bigint, track string, play_timestamp bigint, save_timestamp bigint"
    )
    latest = d.groupBy("user", "slice").agg(F.max(BATCH).alias(BATCH))
    return (
        d.join(latest, ["user", "slice", BATCH], "left_semi")
        .where(F.col("track").isNotNull())
        .select("user", "track", "play_timestamp", "save_timestamp")
    )


def stream_followed_by(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None,
    within_ms: int = events.HOUR_MS, slice_ms: int = MS_PER_DAY,
) -> DataFrame:
    """Play-then-save matches kept current as both logs arrive.

    Clean events are stored by (day slice, batch). A new event in slice s
    can change the matches of plays in slice s and of the last play of
    slice s - 1, so each batch re-runs the batch operator on the stored
    events of exactly those (user, slice) pairs and their next slices --
    reading only those slice partitions -- and stores the recomputed
    matches of the pairs, each replacing the previous version. A late event
    that separates a play from its save therefore removes the match.
    """
    work = work or work_folder(spark, "stream_followed_by")
    store, table = f"{work}/events", f"{work}/matches"
    cols = ["user", "track", "timestamp"]
    plays = _plays_stream(spark, folder, max_files_per_trigger).select(*cols, F.lit(0).alias("kind"))
    saves = file_stream(spark, table_path(folder, "saves"), SCHEMAS["saves"], max_files_per_trigger).select(
        *cols, F.lit(1).alias("kind")
    )
    both = plays.unionByName(saves)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = batch.where(F.col("timestamp").isNotNull() & F.col("track").isNotNull()).withColumn(
            "slice", time_bucket("timestamp", slice_ms)
        )
        write_delta(ev, store, batch_id, partition_by=["slice"])
        touched = ev.select("user", "slice").distinct()
        affected = touched.unionByName(touched.select("user", (F.col("slice") - 1).alias("slice"))).distinct()
        needed = affected.unionByName(affected.select("user", (F.col("slice") + 1).alias("slice"))).distinct()
        stored = spark.read.parquet(store).where(F.col(BATCH) <= batch_id)
        sel = stored.join(F.broadcast(needed.select("slice").distinct()), "slice", "left_semi").join(
            needed, ["user", "slice"], "left_semi"
        )
        m = events.followed_by(
            sel.where(F.col("kind") == 0), sel.where(F.col("kind") == 1), within_ms=within_ms
        ).withColumn("slice", time_bucket("play_timestamp", slice_ms))
        m = m.join(affected, ["user", "slice"], "left_semi")
        markers = affected.select(
            "user", "slice", F.lit(None).cast("string").alias("track"),
            F.lit(None).cast("bigint").alias("play_timestamp"), F.lit(None).cast("bigint").alias("save_timestamp"),
        )
        write_delta(m.select(*markers.columns).unionByName(markers), table, batch_id)

    run_until_caught_up(both, handle, f"{work}/checkpoint")
    return read_followed_by(spark, table)
