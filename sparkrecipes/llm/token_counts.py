"""Document lengths in flat token files.

A flat file holds nothing but token numbers, with an end-of-document number
after each document and no index. Files are cut into blocks that are searched
for the end number independently. A document that crosses blocks is stitched
together by a running scan over the blocks' summaries: the last end before a
block is where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute local path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def count_document_tokens(
    spark: SparkSession, path: str, end_token: int, token_type: str = "uint16", block_tokens: int = 2 << 20
) -> DataFrame:
    """One row for each document in the token files under `path`.

    Returns `file`, `document` (its number in the file, from 0), `start` (its
    first token's place), `n_tokens` (without the end) and `ended`, false for
    tokens after a file's last end. Two ends in a row enclose an empty
    document; an empty file has none. Bytes beyond the last whole token of a
    file belong to no document.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(path).select("path", F.floor(F.col("length") / width).alias("size"))
    blocks = (
        files.where("size > 0")
        .select("path", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(block_tokens).cast("bigint"))).alias("at"))
        .repartition("path", "at")
    )

    def find_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = open_store(row["path"])
                with store.open_input_file(name) as file:
                    block = file.read_at(min(block_tokens, row["size"] - row["at"]) * width, row["at"] * width)
                ends = np.flatnonzero(np.frombuffer(block, token_type) == end_token) + row["at"]
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], schema=found)

    found = pa.schema(
        [("path", pa.string()), ("size", pa.int64()), ("at", pa.int64()), ("ends", pa.list_(pa.int64()))]
    )
    ends = blocks.mapInArrow(find_ends, "path string, size bigint, at bigint, ends array<bigint>")
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = ends.select(
        F.col("path").alias("file"),
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)).alias("since"),
        # After the last block, the rest of the file is a document of its own.
        F.when(F.col("at") + block_tokens >= F.col("size"), F.col("size")).alias("stop"),
    )
    last = F.coalesce(F.array_max("ends") + 1, F.col("since"))
    open_end = F.when(F.col("stop") > last, F.array("stop")).otherwise(F.array().cast("array<bigint>"))
    bounds = F.concat(F.array("since"), F.transform("ends", lambda e: e + 1))
    return placed.select(
        "file", "before", bounds.alias("bounds"), F.size("ends").alias("whole"), F.posexplode(F.concat("ends", open_end)).alias("k", "end")
    ).select(
        "file",
        (F.col("before") + F.col("k")).alias("document"),
        F.get("bounds", F.col("k")).alias("start"),
        (F.col("end") - F.get("bounds", F.col("k"))).alias("n_tokens"),
        (F.col("k") < F.col("whole")).alias("ended"),
    )
