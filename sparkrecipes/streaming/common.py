"""Stream sources, batch-numbered delta tables and a run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch"


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the rows of the files under `path`, read with a fixed schema.

    `path` may be a folder that receives new files or a single file; a
    single file is addressed through a glob, since the file source expects
    a folder.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        path = path[:-1] + f"[{path[-1]}]"
    return reader.load(path)


def write_delta(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as the delta of micro-batch `batch_id`, replacing any
    earlier attempt of the same batch and nothing else."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def stored_deltas(spark: SparkSession, path: str) -> DataFrame | None:
    """All deltas under `path`, or None before the first one with rows. A table
    that is there but can't be read is an error, not an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_deltas(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All deltas written so far under `path` (empty before the first batch).

    `schema` lists the data columns; the partition columns are discovered.
    """
    found = stored_deltas(spark, path)
    return spark.createDataFrame([], f"{schema}, {BATCH} bigint") if found is None else found


def run_until_caught_up(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    continuous: bool = False,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Start `stream` through `handler` with its progress in `checkpoint`.

    By default it processes everything available and stops (restart it
    later from the same checkpoint to pick up new input); with
    `continuous=True` it keeps polling and the caller owns the query.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if continuous:
        return writer.trigger(processingTime=processing_time).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
