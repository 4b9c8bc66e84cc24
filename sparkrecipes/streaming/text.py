"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.operators.text import word_count
from sparkrecipes.session import work_folder
from sparkrecipes.sources.tables import SCHEMAS, table_path
from sparkrecipes.streaming.common import file_stream, read_deltas, run_until_caught_up, write_delta


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current word counts: the per-batch counts summed."""
    return read_deltas(spark, table, "word string, n bigint").groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n")
    )


def stream_word_count(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Word counts of `doc_lines` text read as a stream, kept as per-batch
    counts in a durable table; returns the totals once caught up."""
    work = work or work_folder(spark, "stream_word_count")
    table = f"{work}/counts"
    lines = file_stream(spark, table_path(folder, "doc_lines"), SCHEMAS["doc_lines"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_delta(word_count(batch, "text"), table, batch_id)

    run_until_caught_up(lines, handle, f"{work}/checkpoint")
    return read_word_counts(spark, table)
