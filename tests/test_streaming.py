"""Streaming jobs fed in several micro-batches -- rows in random time order,
so later batches bring earlier plays -- then restarted from their
checkpoint after more files arrive, compared with the batch jobs over the
same files each time."""

import os

import pytest
from pyspark.sql import functions as F

from sparkrecipes.plans import listening, text
from sparkrecipes.sources.tables import read_table, table_path
from sparkrecipes.streaming import ingest as stream_ingest
from sparkrecipes.streaming import plays as stream_plays
from sparkrecipes.streaming import text as stream_text
from sparkrecipes.streaming.common import read_deltas, write_delta
from tests.helpers import rows


@pytest.fixture(scope="module")
def source(data_dir):
    # The copy with nulls, repeated rows and repeated keys.
    return os.path.join(data_dir, "odd")


def _write_part(spark, source, folder, name, first: bool, files: int):
    """Append one share of table `name` to `folder` as `files` files: three
    quarters of the rows the first time, the rest the second (by row hash,
    so copies of a row travel together)."""
    df = read_table(spark, source, name)
    share = F.pmod(F.xxhash64(*df.columns), F.lit(4)) < 3
    part = df.where(share if first else ~share)
    (
        part.withColumn("_r", F.rand(7 if first else 11))
        .repartition(files)
        .sortWithinPartitions("_r")
        .drop("_r")
        .write.mode("append")
        .parquet(table_path(folder, name))
    )


CASES = [
    (stream_plays.stream_play_counts, listening.value_counts, ["plays"]),
    (stream_plays.stream_top_tracks, listening.plays_per_track_top, ["plays"]),
    (stream_plays.stream_sessions, listening.sessions, ["plays"]),
    (stream_plays.stream_followed_by, listening.followed_by, ["plays", "saves"]),
    (stream_ingest.stream_ingest_plays, listening.ingest_plays, ["plays"]),
    (stream_text.stream_word_count, text.word_count, ["doc_lines"]),
]


@pytest.mark.parametrize("stream_job, batch_job, tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_across_batches_and_restart(spark, work, source, stream_job, batch_job, tables):
    folder, state = f"{work}/tables", f"{work}/state"
    for t in tables:
        _write_part(spark, source, folder, t, first=True, files=3)
    assert rows(stream_job(spark, folder, state, 1)) == rows(batch_job(spark, folder))
    for t in tables:
        _write_part(spark, source, folder, t, first=False, files=2)
    assert rows(stream_job(spark, folder, state, 1)) == rows(batch_job(spark, folder))


def test_stream_daily_users_estimate(spark, work, source):
    folder, state = f"{work}/tables", f"{work}/state"
    _write_part(spark, source, folder, "plays", first=True, files=3)
    _write_part(spark, source, folder, "plays", first=False, files=2)
    exact = dict(listening.daily_active_users(spark, folder).collect())
    est = dict(stream_plays.stream_daily_active_users_approx(spark, folder, state, 1).collect())
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_missing_tables_are_empty_and_unreadable_ones_an_error(spark, work):
    assert read_deltas(spark, f"{work}/none", "user string").isEmpty()
    write_delta(spark.createDataFrame([], "user string"), f"{work}/empty", 0)
    assert read_deltas(spark, f"{work}/empty", "user string").isEmpty()
    spark.createDataFrame([("not a table",)], "value string").write.text(f"{work}/text")
    with pytest.raises(Exception):
        read_deltas(spark, f"{work}/text", "user string").collect()
