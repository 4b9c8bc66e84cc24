"""Named tables of the music service, read from a folder of parquet files.

Each table is stored as `<folder>/<name>.parquet` (a file or a folder of
part files). Reading with the declared schema skips footer inference and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "plays": "user string, track string, timestamp bigint",
    "saves": "user string, track string, timestamp bigint",
    "ratings": "user string, item string, score double",
    "user_meta": "user string, age int, income double, score double",
    "track_meta": (
        "track struct<id: string, name: string, artist: struct<id: string, name: string>>, "
        "audio struct<tempo: int, key: string>"
    ),
    "messy_profiles": "user string, gender string, scores array<double>, favorites array<string>",
    "doc_lines": "doc_id bigint, doc string, line int, text string",
    "links": "src string, dst string",
    "track_vectors": "track string, vec array<double>",
    "taste_maps": "user string, source string, weights map<string, double>",
    "blocked_tracks": "track string, reason string, added_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
