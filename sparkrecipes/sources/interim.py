"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sparkrecipes.session import work_folder

# Rows of a few numbers that are worth a file of their own.
ROWS_A_FILE = 500_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written to the shared work folder and read back.

    Later steps and retried tasks then see the same rows, at the cost of one
    write instead of a recomputation.
    """
    path = work_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_narrow(df: DataFrame, job: str, rows: int) -> DataFrame:
    """`df`, of a few numbers a row and about `rows` rows, stored in as many
    files as these need, and at least one for every core.

    Creating a small file takes longer than filling it, so steps over few rows
    would otherwise cost in proportion to the number of shuffle partitions.
    """
    files = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_A_FILE))
    return stored(df.coalesce(files), job)


@contextmanager
def stored_by_key(df: DataFrame, job: str, *keys: str) -> Iterator[DataFrame]:
    """`df` stored in buckets by `keys`, for several joins on just these.

    A join reads the buckets where they are and moves only its other side.
    The table is known to the catalogue as long as the context lasts, so what
    is made from it has to be stored within.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"interim_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    try:
        writer.option("path", work_folder(spark, job)).option("compression", "zstd").saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
