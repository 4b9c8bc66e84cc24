"""Two-pass external shuffle of records into shards.

The first pass scatters records over buckets that fit in a task's memory:
a seeded hash of the key picks the shard, a second one the bucket within the
shard. The second pass shuffles every bucket with Fisher-Yates (Spark's
`shuffle`) and writes it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shard_of(key: Column, n_shards: int, seed: int = 17) -> Column:
    """The shard of a key: the one whose seeded hash with the key is highest.

    Only the key and the shard count decide. One more shard takes over the
    keys for which its own hash is highest and moves no other key.
    """
    scores = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)), F.lit(s).alias("shard")) for s in range(n_shards)]
    return F.array_max(F.array(*scores))["shard"]


def write_shards(
    docs: DataFrame,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    n_shards: int = 40,
    bucket_bytes: int = 16 << 20,
    seed: int = 17,
    stretch: Column | None = None,
) -> DataFrame:
    """Write `docs` in random order as `n_shards` shards under `path`.

    Files lie in one folder per shard and hold every record whole, in the
    column `record`, with its `bucket` and its place `pos` in the bucket. The
    number of buckets of a shard follows from its size, so that a bucket
    stays near `bucket_bytes` however large or uneven the shards are. Null
    keys share one shard and are spread over its buckets by their text.

    Documents whose order matters are shuffled only within stretches of it:
    `stretch` numbers consecutive stretches, each of which is one bucket of
    every shard. The caller keeps them small enough for a task's memory.
    Returns the shards as `read_shards` does.
    """
    spark = docs.sparkSession
    placed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
        shard_of(docs[key], n_shards, seed).alias("shard"),
        (F.xxhash64(docs[key], docs[text], F.lit(seed + 1)) if stretch is None else stretch).alias("spread"),
    )
    sizes = [] if stretch is not None else (
        docs.groupBy(shard_of(docs[key], n_shards, seed).alias("shard"))
        .agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("bytes"))
        .collect()
    )
    buckets = {r["shard"]: max(1, math.ceil(r["bytes"] / bucket_bytes)) for r in sizes}
    per_shard = F.array(*[F.lit(buckets.get(s, 1)) for s in range(n_shards)])
    bucket = F.pmod("spread", F.get(per_shard, F.col("shard"))) if stretch is None else F.col("spread").cast("bigint")
    (
        placed.groupBy("shard", bucket.alias("bucket"))
        .agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
        .select("shard", "bucket", F.posexplode("records").alias("pos", "record"))
        .write.partitionBy("shard")
        .parquet(path)
    )
    return read_shards(spark, path, docs)


def read_shards(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The written records with `shard` and `slot`, gapless from 0 per shard.

    `like` gives the records' columns. The result has `record`, `shard` and
    `slot`, so a record may have columns of any name.
    """
    schema = f"bucket bigint, pos int, record {like.schema.simpleString()}, shard int"
    written = spark.read.schema(schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    return written.join(starts, ["shard", "bucket"]).select(
        "record", "shard", (F.col("start") + F.col("pos")).alias("slot")
    )
