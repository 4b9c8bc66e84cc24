"""Jobs over audio embeddings `track_vectors (track, vec)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.operators import vectors
from sparkrecipes.sources.tables import read_table

VECTOR_LENGTH = 16


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return vectors.usable_vectors(read_table(spark, folder, "track_vectors"), "track", "vec", VECTOR_LENGTH)


def _finite_vectors(spark: SparkSession, folder: str) -> DataFrame:
    finite = F.forall("vec", lambda x: F.abs(x) < float("inf"))
    return _vectors(spark, folder).where(finite).select("track", "vec")


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of every pair of tracks saved by a common user.

    Saves are narrowed to tracks with a usable vector before pairing, so
    tracks that cannot be scored never enter the pair generation.
    """
    vecs = _vectors(spark, folder)
    saves = read_table(spark, folder, "saves").join(vecs.select("track"), "track", "left_semi")
    pairs = vectors.co_occurring_pairs(saves, "user", "track", "track_a", "track_b")
    return vectors.score_pairs(pairs, vecs, "track", "vec", "track_a", "track_b", "cosine", VECTOR_LENGTH)


COSINE_SCORES_SQL = """
WITH v AS (SELECT DISTINCT track, vec FROM track_vectors
           WHERE vec IS NOT NULL AND len(vec) = 16
             AND len(list_filter(vec, lambda x: x IS NULL OR isnan(x))) = 0
             AND len(list_filter(vec, lambda x: x <> 0)) > 0),
s AS (SELECT DISTINCT "user", track FROM saves WHERE track IN (SELECT track FROM v)),
p AS (SELECT DISTINCT a.track AS track_a, b.track AS track_b FROM s a JOIN s b
      ON a."user" = b."user" AND a.track < b.track)
SELECT p.track_a, p.track_b,
       list_dot_product(va.vec, vb.vec) / sqrt(list_dot_product(va.vec, va.vec) * list_dot_product(vb.vec, vb.vec)) AS cosine
FROM p JOIN v va ON va.track = p.track_a JOIN v vb ON vb.track = p.track_b
"""


def nearest_tracks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every track with a usable vector, its k most similar other tracks."""
    return vectors.nearest_neighbours(_finite_vectors(spark, folder), "track", "vec", k)


NEAREST_TRACKS_SQL = """
WITH v AS (SELECT DISTINCT track, vec FROM track_vectors
           WHERE vec IS NOT NULL AND len(vec) = 16
             AND len(list_filter(vec, lambda x: x IS NULL OR isnan(x))) = 0
             AND len(list_filter(vec, lambda x: x <> 0)) > 0),
s AS (SELECT a.track, b.track AS neighbour,
             list_dot_product(a.vec, b.vec) / sqrt(list_dot_product(a.vec, a.vec) * list_dot_product(b.vec, b.vec)) AS cosine
      FROM v a JOIN v b ON a.track <> b.track)
SELECT track, rank, neighbour, cosine FROM (
  SELECT *, (row_number() OVER (PARTITION BY track ORDER BY cosine DESC, neighbour))::INTEGER AS rank FROM s
) WHERE rank <= 10
"""


def score_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """For every track that isn't blocked, the blocked track that sounds most
    like it: finds blocked recordings uploaded again."""
    tracks = _finite_vectors(spark, folder)
    blocked = read_table(spark, folder, "blocked_tracks").select("track").distinct()
    return vectors.closest_query(
        tracks.join(blocked, "track", "left_anti"),
        tracks.join(blocked, "track", "left_semi"),
        "track",
        "vec",
        VECTOR_LENGTH,
        "blocked_track",
    )


SCORE_CATALOGUE_SQL = """
WITH v AS (SELECT DISTINCT track, vec FROM track_vectors
           WHERE vec IS NOT NULL AND len(vec) = 16
             AND len(list_filter(vec, lambda x: x IS NULL OR NOT isfinite(x))) = 0
             AND len(list_filter(vec, lambda x: x <> 0)) > 0),
q AS (SELECT * FROM v WHERE track IN (SELECT track FROM blocked_tracks))
SELECT v.track, q.track AS blocked_track,
       list_dot_product(v.vec, q.vec) / sqrt(list_dot_product(v.vec, v.vec) * list_dot_product(q.vec, q.vec)) AS cosine
FROM v, q WHERE v.track NOT IN (SELECT track FROM q)
QUALIFY row_number() OVER (PARTITION BY v.track ORDER BY cosine DESC, q.track) = 1
"""
