"""Continuous load of arriving play files into a clean, de-duplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.functions.time import utc_day
from sparkrecipes.operators.joins import broadcast_if_bounded
from sparkrecipes.session import work_folder
from sparkrecipes.sources.ingest import complete_rows
from sparkrecipes.sources.tables import SCHEMAS, table_path
from sparkrecipes.streaming.common import BATCH, file_stream, read_deltas, run_until_caught_up, stored_deltas, write_delta

COLUMNS = ["user", "track", "timestamp"]


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    return read_deltas(spark, table, "user string, track string, timestamp bigint, day date").select(*COLUMNS)


def stream_ingest_plays(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read new play files with the fixed schema as they arrive; write rows
    with a NULL to a quarantine table and append only rows not already in
    the clean table.

    The clean table is partitioned by UTC day, so a batch checks its rows
    against the stored rows of its own days only -- however late a repeat
    arrives, it meets its first copy there. A replayed batch ignores its own
    earlier attempt and rewrites it.
    """
    work = work or work_folder(spark, "stream_ingest_plays")
    clean, quarantine = f"{work}/clean", f"{work}/quarantine"
    src = file_stream(spark, table_path(folder, "plays"), SCHEMAS["plays"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = complete_rows(batch, COLUMNS)
        write_delta(batch.where(~ok), quarantine, batch_id)
        fresh = batch.where(ok).dropDuplicates(COLUMNS).withColumn("day", utc_day("timestamp"))
        stored = stored_deltas(spark, clean)
        if stored is not None:
            days = broadcast_if_bounded(fresh.select("day").distinct())
            stored = stored.where(F.col(BATCH) < batch_id).join(days, "day", "left_semi")
            fresh = fresh.join(stored.select(*COLUMNS, "day"), [*COLUMNS, "day"], "left_anti")
        write_delta(fresh, clean, batch_id, partition_by=["day"])

    run_until_caught_up(src, handle, f"{work}/checkpoint")
    return read_clean(spark, clean)
