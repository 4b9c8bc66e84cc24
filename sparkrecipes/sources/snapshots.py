"""Tables kept as numbered snapshots, on plain parquet.

A table at `path` holds one folder `version=<n>` for each snapshot; readers
take the newest complete one. A job writes the next snapshot beside the last,
and Spark marks it complete when all its files are there. A job that stops
midway so leaves the table as it was, and readers never see half of a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


def _snapshots(spark: SparkSession, path: str) -> dict[int, bool]:
    """The snapshots under `path`, and whether each is complete. A folder that
    is there but holds none is no such table, and an error."""
    at = spark._jvm.org.apache.hadoop.fs.Path
    folder = at(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith(PREFIX)]
    if not found:
        raise AnalysisException(f"{path} holds no snapshots of a table")
    return {int(p.getName()[len(PREFIX) :]): files.exists(at(p, "_SUCCESS")) for p in found}


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The number of the newest complete snapshot; None if there is none."""
    return max((n for n, complete in _snapshots(spark, path).items() if complete), default=None)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete snapshot."""
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no snapshot table at {path}")
    return spark.read.parquet(f"{path}/{PREFIX}{v}")


def publish(rows: DataFrame, path: str) -> int:
    """Make `rows` the table's newest snapshot, and return its number. They
    may come from the table itself: earlier snapshots stay as they are."""
    new = max(_snapshots(rows.sparkSession, path), default=-1) + 1
    rows.write.parquet(f"{path}/{PREFIX}{new}")
    return new


def upsert(updates: DataFrame, path: str, key: Sequence[str]) -> int:
    """Publish the current rows whose key is not in `updates`, plus
    `updates`. Returns the new snapshot's number."""
    spark = updates.sparkSession
    if latest_version(spark, path) is None:
        return publish(updates, path)
    kept = read_latest(spark, path).join(updates.select(*key), list(key), "left_anti")
    return publish(kept.unionByName(updates), path)
