"""PageRank and node degrees over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecipes.operators.joins import MAX_KEY_ROWS_PER_TASK, broadcast_if_bounded
from sparkrecipes.sources.interim import stored_by_key


def link_degrees(edges: DataFrame, src: str = "src", dst: str = "dst", node: str = "node") -> DataFrame:
    """(node, out_degree, in_degree) for every node seen as a source or a
    destination; every edge row counts, parallel edges and self-links too."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col(src).alias("n"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col(dst).alias("n"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.n").alias(node)).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"), F.sum("e.i").cast("bigint").alias("in_degree")
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    rounds: int = 10,
    damping: float = 0.85,
    keep_all_nodes: bool = False,
    node: str = "node",
    rank: str = "rank",
    max_fan_out: int = MAX_KEY_ROWS_PER_TASK,
) -> DataFrame:
    """Iterative PageRank with the classic unnormalised update.

    Every distinct source starts at 1.0. Each round, a node receiving any
    contribution gets `(1 - damping) + damping * sum(rank(u) / outdeg(u))`
    over its in-edges from ranked nodes; nodes receiving none lose their
    rank. Parallel edges count. With `keep_all_nodes=True` every node is
    reported, unranked ones at `1 - damping`.

    Parallel edges are folded into a weight once, and the weighted edge list
    is stored in buckets by source, so that edges stay where they are and
    each round shuffles only ranks and what they pass on. A source with more than `max_fan_out`
    distinct targets has its edges cut into parts by a hash of the target,
    and its rank is copied to each part, so no task holds a hub's whole
    edge list. Each round's ranks are checkpointed to the
    session's checkpoint folder: the plan stays one round deep and a lost
    executor recomputes at most one round.
    """
    spark = edges.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            raise RuntimeError("pagerank needs spark.checkpoint.dir to cut lineage between rounds")
        spark.sparkContext.setCheckpointDir(ckpt)
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
    mult = e.groupBy("_s", "_d").agg(F.count(F.lit(1)).alias("_m"))
    outdeg = e.groupBy("_s").agg(F.count(F.lit(1)).alias("_o"))
    # Sources to split, stored once so the rounds never recompute them.
    split = (
        mult.groupBy("_s")
        .agg(F.count(F.lit(1)).alias("_f"))
        .where(F.col("_f") > max_fan_out)
        .select("_s", F.ceil(F.col("_f") / F.lit(max_fan_out)).cast("int").alias("_parts"))
        .checkpoint()
    )
    edge_w = mult.join(outdeg, "_s").select("_s", "_d", (F.col("_m") / F.col("_o")).alias("_w"))
    if split.isEmpty():
        # No hub: one part per source and a join on the source alone.
        keys = ["_s"]
        weighted = edge_w

        def spread(r: DataFrame) -> DataFrame:
            return r
    else:
        keys = ["_s", "_p"]
        parts = broadcast_if_bounded(split)
        n_parts = F.coalesce(F.col("_parts"), F.lit(1))
        weighted = edge_w.join(parts, "_s", "left").select(
            "_s", "_d", "_w", F.pmod(F.xxhash64("_d"), n_parts.cast("long")).cast("int").alias("_p")
        )

        def spread(r: DataFrame) -> DataFrame:
            return r.join(parts, "_s", "left").select(
                "_s", "_r", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("_p")
            )

    ranks = e.select(F.col("_s").alias("_n")).distinct().withColumn("_r", F.lit(1.0))
    with stored_by_key(weighted, "pagerank", *keys) as links:
        for _ in range(rounds):
            ranks = (
                links.join(spread(ranks.withColumnRenamed("_n", "_s")), keys)
                .groupBy(F.col("_d").alias("_n"))
                .agg(((1.0 - damping) + damping * F.sum(F.col("_r") * F.col("_w"))).alias("_r"))
                .checkpoint()
            )
    out = ranks.select(F.col("_n").alias(node), F.col("_r").alias(rank))
    if keep_all_nodes:
        nodes = e.select(F.explode(F.array("_s", "_d")).alias(node)).distinct()
        out = nodes.join(out, node, "left").select(
            node, F.coalesce(F.col(rank), F.lit(1.0 - damping)).alias(rank)
        )
    return out
