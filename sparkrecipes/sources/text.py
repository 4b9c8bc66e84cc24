"""Text files as lines, and `key: count` report lines as text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (`value string`) per line of every text file under `path`."""
    return spark.read.text(path)


def format_counts(df: DataFrame, key: str | Column, count: str | Column, name: str = "line") -> DataFrame:
    """One string per row: the key, a colon, a space and the count in decimal."""
    k = F.col(key) if isinstance(key, str) else key
    c = F.col(count) if isinstance(count, str) else count
    return df.select(F.concat_ws(": ", k, c.cast("string")).alias(name))


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row of `column` under `path`, replacing it.

    Spark's file commit protocol publishes the files only when every task
    has finished, so a failed run leaves no half-written report behind a
    success marker, and a rerun replaces the folder.
    """
    df.select(column).write.mode("overwrite").text(path)
