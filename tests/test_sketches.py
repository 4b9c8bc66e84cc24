"""Estimates are checked against their guarantees, not their digits."""

import os

import pytest
from pyspark.sql import functions as F

from sparkrecipes.functions.numeric import usable
from sparkrecipes.operators import sets, sketches
from sparkrecipes.plans import listening, ratings
from sparkrecipes.sources import ingest
from sparkrecipes.sources.snapshots import publish, read_latest
from sparkrecipes.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_estimates_within_five_percent(spark, folder):
    exact = ratings.count_distinct(spark, folder).first()[0]
    est = ratings.count_distinct_approx(spark, folder).first()[0]
    total, dist = ratings.total_and_distinct_approx(spark, folder).first()
    assert abs(est - exact) <= 0.05 * exact
    assert abs(dist - exact) <= 0.05 * exact
    assert total == ratings.count_rows(spark, folder).first()[0]


def test_estimates_ignore_repeats_and_order(spark, folder):
    r = read_table(spark, folder, "ratings")
    from sparkrecipes.operators.aggregates import count_distinct_approx

    exact = r.select("item").distinct().count()
    a = count_distinct_approx(r, "item").first()[0]
    b = count_distinct_approx(r.unionByName(r).repartition(7, "user").orderBy(F.rand(3)), "item").first()[0]
    assert abs(a - exact) <= 0.05 * exact
    assert a == b


def test_per_key_distinct_estimates(spark, folder):
    exact = {r[0]: r[1] for r in listening.distinct_listeners_per_track(spark, folder).collect()}
    est = {r[0]: r[1] for r in listening.distinct_listeners_per_track_approx(spark, folder).collect()}
    assert exact.keys() == est.keys()
    within10 = sum(abs(est[k] - v) <= 0.1 * v for k, v in exact.items())
    assert all(abs(est[k] - v) <= 0.2 * v for k, v in exact.items())
    assert within10 >= 0.95 * len(exact)
    d_exact = dict(listening.daily_active_users(spark, folder).collect())
    d_est = dict(listening.daily_active_users_approx(spark, folder).collect())
    assert d_exact.keys() == d_est.keys()
    assert all(abs(d_est[k] - v) <= 0.05 * v for k, v in d_exact.items())


def test_median_bounds(spark, folder):
    lower, upper = listening.median_bounds(spark, folder).first()
    (median,) = listening.median_exact(spark, folder).first()
    ts = read_table(spark, folder, "plays").where(F.col("timestamp").isNotNull())
    n = ts.count()
    between = ts.where((F.col("timestamp") > lower) & (F.col("timestamp") < upper)).count()
    assert lower <= median <= upper
    assert between <= 0.02 * n


def test_score_median_bounds_per_item(spark, folder):
    r = read_table(spark, folder, "ratings").where(usable("score"))
    exact = r.groupBy("item").agg(
        F.percentile("score", 0.5).alias("m"), F.count(F.lit(1)).alias("n")
    )
    b = ratings.score_median_bounds_per_item(spark, folder)
    j = exact.join(b, "item")
    assert j.count() == exact.count() == b.count()
    assert j.where((F.col("lower") > F.col("m")) | (F.col("upper") < F.col("m"))).count() == 0
    inside = r.join(b, "item").where((F.col("score") > F.col("lower")) & (F.col("score") < F.col("upper")))
    worst = inside.groupBy("item").count().join(exact, "item").where(F.col("count") > 0.05 * F.col("n"))
    assert worst.count() == 0


def test_bloom_jobs_split_plays(spark, folder):
    plays = read_table(spark, folder, "plays")
    semi = listening.bloom_semi_join(spark, folder)
    diff = listening.bloom_difference(spark, folder)
    blocked = listening.blocked_plays_exact(spark, folder)
    assert semi.count() + diff.count() == plays.count()
    assert blocked.subtract(semi).count() == 0
    assert diff.join(blocked.select("track").distinct(), "track", "left_semi").count() == 0
    off = plays.where(F.col("track").isNotNull()).select("track").distinct().subtract(blocked.select("track").distinct())
    false_pos = semi.select("track").distinct().subtract(blocked.select("track").distinct()).count()
    assert false_pos <= 0.03 * off.count()


def test_medians_ignore_the_order_of_rows(spark, folder):
    plays, scores = read_table(spark, folder, "plays"), read_table(spark, folder, "ratings").where(usable("score"))
    mixed = lambda df: df.repartition(7, F.rand(5))
    assert sketches.median_bounds(plays, "timestamp").first() == sketches.median_bounds(mixed(plays), "timestamp").first()
    by_item = [sketches.median_bounds_by_key(df, "item", "score") for df in (scores, mixed(scores))]
    assert by_item[0].exceptAll(by_item[1]).isEmpty()


def test_many_keys_fill_several_filters(spark):
    keys = spark.range(30_000).select(F.col("id").cast("string").alias("k"))
    assert sets.build_bloom_filters(keys, "k").parts > 1
    found = sets.bloom_semi_join(spark.range(60_000).select(F.col("id").cast("string").alias("k")), keys, "k")
    assert found.join(keys, "k", "left_semi").count() == 30_000
    assert found.count() <= 30_900


def test_only_files_that_are_no_plays_are_rejected(spark, work, tmp_path, monkeypatch):
    spark.createDataFrame([("u", "t", 1), (None, "t", 2)], "user string, track string, timestamp bigint").coalesce(1).write.parquet(f"{tmp_path}/in")
    (tmp_path / "in" / "broken.parquet").write_text("made up for the test")
    result = ingest.ingest_files(spark, f"{tmp_path}/in", f"{work}/clean", f"{work}/aside")
    assert [f.rsplit("/", 1)[1] for f in result.rejected_files] == ["broken.parquet"]
    clean = read_latest(spark, result.clean)
    assert read_latest(spark, f"{work}/aside_files").count() == clean.count() == 1

    def fault(*_):
        raise OSError("connection lost")

    monkeypatch.setattr(ingest, "_matches", fault)
    with pytest.raises(OSError):
        ingest.split_by_schema(spark, f"{tmp_path}/in", clean.schema)


def test_a_run_that_stops_midway_leaves_the_last_table(spark, work, tmp_path):
    plays = spark.createDataFrame([("u", "t", 1), ("u", "t", 1)], "user string, track string, timestamp bigint")
    plays.write.parquet(f"{tmp_path}/in")

    def load():
        return ingest.ingest_files(spark, f"{tmp_path}/in", f"{work}/clean", f"{work}/aside").clean

    clean = load()
    stops = F.when(F.col("timestamp") == 1, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("timestamp"))
    with pytest.raises(Exception, match="made up for the test"):
        publish(plays.withColumn("timestamp", stops.cast("bigint")), clean)
    assert [tuple(r) for r in read_latest(spark, clean).collect()] == [("u", "t", 1)]
    load()
    assert [tuple(r) for r in read_latest(spark, clean).collect()] == [("u", "t", 1)]
