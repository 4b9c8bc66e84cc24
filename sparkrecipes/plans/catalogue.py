"""Jobs over nested track metadata `track_meta (track struct, audio struct)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.operators import cleaning
from sparkrecipes.sources.tables import read_table


def extract_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Artist id and tempo of rows whose track, artist and audio are present."""
    return cleaning.extract_nested(
        read_table(spark, folder, "track_meta"),
        present=["track", "track.artist", "audio"],
        fields={"artist_id": "track.artist.id", "tempo": "audio.tempo"},
    )


EXTRACT_NESTED_SQL = """
SELECT track.artist.id AS artist_id, audio.tempo AS tempo FROM track_meta
WHERE track IS NOT NULL AND track.artist IS NOT NULL AND audio IS NOT NULL
"""


def tempo_stats_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist: tracks, mean, lowest and highest tempo; exact repeats once."""
    t = (
        read_table(spark, folder, "track_meta")
        .where(
            F.col("track").isNotNull()
            & F.col("track.id").isNotNull()
            & F.col("track.artist").isNotNull()
            & F.col("track.artist.id").isNotNull()
            & F.col("audio").isNotNull()
            & F.col("audio.tempo").isNotNull()
        )
        .distinct()
        .select(F.col("track.artist.id").alias("artist_id"), F.col("audio.tempo").alias("tempo"))
    )
    return t.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("tempo").alias("mean_tempo"),
        F.min("tempo").alias("min_tempo"),
        F.max("tempo").alias("max_tempo"),
    )


TEMPO_STATS_PER_ARTIST_SQL = """
WITH t AS (SELECT DISTINCT * FROM track_meta
           WHERE track IS NOT NULL AND track.id IS NOT NULL AND track.artist IS NOT NULL
             AND track.artist.id IS NOT NULL AND audio IS NOT NULL AND audio.tempo IS NOT NULL)
SELECT track.artist.id AS artist_id, count(*)::BIGINT AS tracks, avg(audio.tempo)::DOUBLE AS mean_tempo,
       min(audio.tempo) AS min_tempo, max(audio.tempo) AS max_tempo
FROM t GROUP BY 1
"""
