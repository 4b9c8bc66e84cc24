"""Listening sessions, each reported once when no play can change it any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.functions.time import MS_PER_DAY
from sparkrecipes.operators.events import HOUR_MS
from sparkrecipes.sources.tables import SCHEMAS
from sparkrecipes.streaming.common import file_stream


def append_closed_sessions(
    spark: SparkSession,
    plays: str,
    table: str,
    checkpoint: str,
    delay_ms: int = MS_PER_DAY,
    gap_ms: int = HOUR_MS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the play files that arrived under `plays`, append the sessions
    that are complete to `table`, and return the table.

    A session is a user's plays less than `gap_ms` apart. It is complete once a
    play arrives that is at least `delay_ms + gap_ms` later than its last one;
    plays that arrive later than `delay_ms` may be lost. Open sessions wait in
    Spark's state store under `checkpoint`. A call after a stop goes on from
    there: the table's log names the files of finished batches only, so no
    session is lost or repeated. How files are grouped into batches changes
    nothing.
    """
    # A session window also takes in a play that comes exactly at its end, so it
    # ends a millisecond early, and the watermark waits a millisecond more.
    window = F.session_window("at", f"{gap_ms - 1} milliseconds")
    arrived = file_stream(spark, plays, SCHEMAS["plays"], max_files_per_trigger)
    sessions = (
        arrived.where("timestamp is not null")
        .withColumn("at", F.timestamp_millis("timestamp"))
        .withWatermark("at", f"{delay_ms + 1} milliseconds")
        .groupBy("user", window)
        .agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
        .select("user", "start", (F.col("last") - F.col("start")).alias("duration"), "n")
    )
    writer = sessions.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(table).awaitTermination()
    return spark.read.schema("user string, start bigint, duration bigint, n bigint").parquet(table)
