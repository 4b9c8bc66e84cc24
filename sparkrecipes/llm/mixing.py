"""Mixing sources to target weights by Pfair scheduling.

Every source is cut into blocks of equally many rows. Block `j` of a source
with share `w` of the turns is released at `j / w` and due at `(j + 1) / w`;
at each turn the released block that is due first goes next. A source so
stays within about one block of its exact share, however long the mix is.
When a source ends, the others keep their proportions.

Time is cut into slices, which are scheduled side by side. How many blocks of
each source come before a slice follows from the weights alone: running sums
of what is due are rounded down, which keeps every source within one block and
all of them together exact. All rows are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecipes.llm.common import let, stored


def _turns(active: Column, start: Column) -> Column:
    """The turns of a slice of time that begins at `start`: an array of
    `source, block`, earliest deadline first.

    `active` has for each source its first block in the slice, the number of
    blocks, its share `w`, the time `ends` when its last block is due, and
    `lead`, which places deadlines: block `j` is due at `(j + lead) / w`.
    """
    blocks = F.aggregate(active, F.lit(0).cast("bigint"), lambda n, s: n + s["blocks"])

    def step(state, _):
        # The others speed up when a source has ended.
        shares = F.aggregate(
            active, F.lit(0.0), lambda total, s: total + F.when(s["ends"] > state["now"], s["w"]).otherwise(F.lit(0.0))
        )

        def due(now):
            def candidate(s, k):
                at = s["first"] + F.get(state["given"], k) + s["lead"]
                return F.when(
                    F.get(state["given"], k) < s["blocks"],
                    F.struct(((at - 1) / s["w"] >= now - 1e-6).alias("early"), (at / s["w"]).alias("due"), k.alias("k")),
                )

            return F.array_min(F.transform(active, candidate))["k"]

        def go(now, k):
            block = F.struct(
                F.get(active, k)["source"].alias("source"),
                (F.get(active, k)["first"] + F.get(state["given"], k)).alias("block"),
            )
            return F.struct(
                F.transform(state["given"], lambda g, i: g + (i == k).cast("bigint")).alias("given"),
                F.concat(state["turns"], F.array(block)).alias("turns"),
                now.alias("now"),
            )

        passed = F.when(shares > 0, 1 / shares).otherwise(F.lit(1.0))
        return let(state["now"] + passed, lambda now: let(due(now), lambda k: go(now, k)))

    begin = F.struct(
        F.transform(active, lambda s: F.lit(0).cast("bigint")).alias("given"),
        F.array().cast("array<struct<source:string,block:bigint>>").alias("turns"),
        start.alias("now"),
    )
    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), blocks), begin, step, lambda s: s["turns"])


def schedule(sources: DataFrame, slice_turns: int = 1000) -> DataFrame:
    """`source, block, turn` for all blocks of `sources (source, weight, blocks)`.

    Weights are used as they are, never rounded. A source due less than once
    in `slice_turns` turns has its blocks set at regular times from a seeded
    random start on; where many such sources meet, the others may be off by a
    few blocks, for that slice only.
    """
    total, n = sources.where("blocks > 0").agg(F.sum("weight"), F.sum("blocks")).first()
    span = float(slice_turns)
    planned = sources.where("blocks > 0").select(
        "source", "blocks", F.greatest(F.col("weight") / (total or 1.0), F.lit(1e-12)).alias("w")
    )
    slices = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("blocks") / (F.col("w") * span)) - 1)
    so_far = Window.partitionBy("slice").orderBy("source")
    in_time = Window.partitionBy("source").orderBy("slice")
    before = F.coalesce(F.lag("sum").over(so_far), F.lit(0.0))
    often = (
        planned.where(F.col("w") * span >= 1)
        .select("*", F.explode(slices).alias("slice"))
        .withColumn("sum", F.sum(F.col("w") * span * F.col("slice")).over(so_far))
        .withColumn("first", F.least("blocks", F.floor("sum") - F.floor(before)))
        .withColumn("first", F.max("first").over(in_time))
        .select(
            "slice", "source", "first",
            (F.coalesce(F.lead("first").over(in_time), F.col("blocks")) - F.col("first")).alias("blocks"),
            "w", (F.col("blocks") / F.col("w")).alias("ends"), F.lit(1.0).alias("lead"),
        )
    )
    lead = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    rarely = (
        planned.where(F.col("w") * span < 1)
        .select("*", lead.alias("lead"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("first"))
        .select(
            F.floor((F.col("first") + F.col("lead")) / F.col("w") / span).alias("slice"), "source", "first",
            F.lit(1).cast("bigint").alias("blocks"), "w", (F.col("blocks") / F.col("w")).alias("ends"), "lead",
        )
    )
    active = F.struct("source", "first", "blocks", "w", "ends", "lead")
    planned = stored(
        often.union(rarely)
        .where("blocks > 0")
        .groupBy("slice")
        .agg(F.array_sort(F.collect_list(active)).alias("active"), F.sum("blocks").alias("turns")),
        "mixing",
    )
    # One short row for each slice, so one task can add them up.
    starts = planned.select("slice", (F.sum("turns").over(Window.orderBy("slice")) - F.col("turns")).alias("start"))
    # Slices are few bytes but much work; an explicit count keeps them apart.
    apart = planned.repartition(min(10_000, 1 + (n or 0) // slice_turns), "slice")
    turns = apart.select("slice", F.posexplode(_turns(F.col("active"), F.col("slice") * span)).alias("turn", "went"))
    return turns.join(starts, "slice").select("went.source", "went.block", (F.col("start") + F.col("turn")).alias("turn"))


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = 100,
    slice_turns: int = 1000,
    seed: int = 23,
) -> DataFrame:
    """Give every row of `docs` its place in the mix.

    Returns `record` (the whole row), `block` (the block's number within its
    source), `turn` (when the block goes) and `place` (the row within the
    block); ordering by turn and place is the mixed order. `weights` gives
    the target weights by source, 1 for sources it doesn't name; without it
    a source weighs the square root of its rows, which lifts small sources.
    Rows without a source form one source of their own. Within a source the
    order is a seeded random one.
    """
    # A source's name, or the empty text for none, so that joins need no nulls.
    name = F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit(""))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
        name.alias("source"),
        F.xxhash64(docs[key], docs[text], F.lit(seed)).alias("order"),
    )
    weight = F.sqrt("rows")
    if weights is not None:
        weight = F.lit(1.0)
        for s, w in weights.items():
            weight = F.when(F.col("source") == "=" + s, F.lit(float(w))).otherwise(weight)
    # Stored, Spark knows how large these tables are and broadcasts them only
    # if they are small.
    sources = stored(
        docs.groupBy(name.alias("source"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("source", "rows", weight.alias("weight"), F.ceil(F.col("rows") / block_rows).alias("blocks")),
        "mixing",
    )
    plan = stored(schedule(sources, slice_turns), "mixing")
    # Rows are numbered within small slices of a source, so that no task
    # orders a whole source; the slices' sizes give each slice its start.
    sliced = rows.join(sources.select("source", "rows"), "source").select(
        "source", "record", "order", F.pmod("order", F.ceil(F.col("rows") / (10 * block_rows))).alias("slice")
    )
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy("source", "slice")
        .count()
        .select("source", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    n = F.col("first") + F.row_number().over(Window.partitionBy("source", "slice").orderBy("order")) - 1
    numbered = sliced.join(starts, ["source", "slice"]).select("source", "record", n.alias("n"))
    its_turn = (numbered["source"] == plan["source"]) & (F.floor(F.col("n") / block_rows) == plan["block"])
    return numbered.join(plan, its_turn).select(
        "record", "block", "turn", (F.col("n") % block_rows).cast("int").alias("place")
    )
