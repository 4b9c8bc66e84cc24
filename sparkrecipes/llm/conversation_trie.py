"""A trie of conversation prefixes, to see what a model would read twice.

Conversations may share their beginning: a recipe says that one starts with
the first turns of another and goes on with its own. The texts are never put
together for that. A run of turns has a fingerprint, and fingerprints of runs
can be appended to each other, or cut off at the front, like the runs
themselves; so the fingerprint of every rebuilt prefix follows from those of
stored turns. Equal fingerprints are one node of the trie. Its members are
compared by the digest of the stored turn each of them ends with, which level
by level proves the whole prefixes equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecipes.llm.common import stored

# A turn x at place k adds x * base ** k modulo 2 ** 64 to a fingerprint.
# Odd bases have inverses, so runs can move to an earlier place as well.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Ids hashed in one piece, and turns summed in one piece.
SLICE = 4096


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents; negative ones are powers of the inverse, since
    every odd number to the power of 2 ** 64 is 1."""
    bits = exponents.astype(np.int64).view(np.uint64)
    result = np.ones(len(bits), np.uint64)
    for k in range(64):
        result *= np.where((bits >> np.uint64(k)) & np.uint64(1), np.uint64(base), np.uint64(1))
        base = base * base % (1 << 64)
    return result


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)


def _moved(run: np.ndarray, lane: int, places: np.ndarray) -> np.ndarray:
    """Fingerprints of runs moved back by `places`."""
    return run.view(np.uint64) * _power(BASES[lane], places)


def _number_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places from 1 and running fingerprints of sorted turns, per
    conversation and range."""
    part = TaskContext.get().partitionId()
    last, n, sums = None, 0, [np.uint64(0), np.uint64(0)]
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = _column(batch, "conv")
        first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
        length = np.diff(np.r_[first, len(conv)])
        goes_on = conv[0] == last
        place = np.arange(len(conv)) - np.repeat(first, length)
        place[: length[0]] += n if goes_on else 0
        found = {"conv": batch.column("conv"), "part": pa.array(np.full(len(conv), part)), "place": pa.array(place + 1)}
        for lane in (0, 1):
            total = np.cumsum(_moved(_column(batch, f"x{lane}"), lane, place), dtype=np.uint64)
            total -= np.repeat(np.r_[np.uint64(0), total[first[1:] - 1]], length)
            total[: length[0]] += sums[lane] if goes_on else np.uint64(0)
            sums[lane] = total[-1]
            found[f"p{lane}"] = pa.array(total.view(np.int64))
        last, n = conv[-1], int(place[-1]) + 1
        yield pa.RecordBatch.from_pydict(found | {c: batch.column(c) for c in ("x0", "x1", "digest", "chars")})


def _earlier_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """For a conversation in several ranges: what lies before each of them."""
    parts = parts.sort_values("part")
    parts["n_before"] = parts["n"].cumsum() - parts["n"]
    for lane in (0, 1):
        total = np.cumsum(_moved(parts[f"p{lane}"].to_numpy(), lane, parts["n_before"].to_numpy()), dtype=np.uint64)
        parts[f"before{lane}"] = np.r_[np.uint64(0), total[:-1]].view(np.int64)
    return parts[["conv", "part", "n_before", "before0", "before1"]]


def _append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`p`: the run `before`, followed by `p` without its start `cut`, moved
    by `shift` places; `up`: the same without the last turn."""
    for batch in batches:
        place, shift = _column(batch, "place"), _column(batch, "shift")
        found = {"conv": batch.column("conv"), "place": pa.array(place + shift)}
        for lane in (0, 1):
            rest = _column(batch, f"p{lane}").view(np.uint64) - _column(batch, f"cut{lane}").view(np.uint64)
            run = _column(batch, f"before{lane}").view(np.uint64) + _moved(rest, lane, shift)
            up = run - _moved(_column(batch, f"x{lane}"), lane, place + shift - 1)
            found |= {f"p{lane}": pa.array(run.view(np.int64)), f"up{lane}": pa.array(up.view(np.int64))}
        yield pa.RecordBatch.from_pydict(found | {c: batch.column(c) for c in ("x0", "x1", "digest", "chars")})


_TURN = "x0 bigint, x1 bigint, digest binary, chars bigint"
_RUN = f"conv bigint, place bigint, p0 bigint, up0 bigint, p1 bigint, up1 bigint, {_TURN}"


def _appended(runs: DataFrame) -> DataFrame:
    """`runs` put together by `_append`; missing numbers are 0."""
    names = ["shift", "before0", "before1", "cut0", "cut1"]
    given = [F.coalesce(F.col(n), F.lit(0)) if n in runs.columns else F.lit(0) for n in names]
    return runs.withColumns({n: g.cast("bigint") for n, g in zip(names, given)}).mapInArrow(_append, _RUN)


def turn_prefixes(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """`conv, place` (from 1), the fingerprint `p` of the conversation up to
    that turn and `up` of it without the turn, and `digest` and `chars` of the
    turn. Ranges of turns are numbered by themselves and then joined, so a
    very long conversation spreads over tasks."""
    said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said).cast("binary"), 256)
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv"),
        F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("x0"),
        F.xxhash64(*said[::-1]).alias("x1"),
        F.unhex(digest).alias("digest"),
        F.length(said[1]).cast("bigint").alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["conv", F.col("turn").asc_nulls_first(), "digest", "row"]
    numbered = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_number_turns, f"conv bigint, part bigint, place bigint, p0 bigint, p1 bigint, {_TURN}"),
        "turns",
    )
    # At most one conversation goes on from a range to the next.
    split = numbered.groupBy("conv").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("conv")
    ends = (
        numbered.join(F.broadcast(split), "conv")
        .groupBy("conv", "part")
        .agg(F.max("place").alias("n"), *[F.max_by(f"p{i}", "place").alias(f"p{i}") for i in (0, 1)])
    )
    before = ends.groupBy("conv").applyInPandas(
        _earlier_parts, "conv bigint, part bigint, n_before bigint, before0 bigint, before1 bigint"
    )
    joined = numbered.join(F.broadcast(before), ["conv", "part"], "left").withColumnRenamed("n_before", "shift")
    return stored(_appended(joined), "turns")


def rebuilt_prefixes(turns: DataFrame, recipes: DataFrame) -> DataFrame:
    """The prefixes of all conversations as `recipes (conv, base, head)` build
    them: the first `head` turns of `base`, or all if it has fewer, then those
    of `conv` after its own first `head`. Place 0 is the empty prefix."""
    recipes = recipes.select(*[F.col(c).cast("bigint") for c in ("conv", "base", "head")])
    runs = [f"{kind}{lane}" for lane in (0, 1) for kind in ("p", "up")]
    columns = ["conv", "place", *runs, "x0", "x1", "digest", "chars"]
    heads = recipes.where("head > 0").withColumn("place", F.explode(F.sequence(F.lit(1).cast("bigint"), "head")))
    heads = heads.drop("head").join(turns.withColumnRenamed("conv", "base"), ["base", "place"])
    joints = heads.groupBy("conv").agg(
        F.max("place").alias("length"), *[F.max_by(f"p{i}", "place").alias(f"before{i}") for i in (0, 1)]
    )
    cuts = turns.select("conv", F.col("place").alias("head"), F.col("p0").alias("cut0"), F.col("p1").alias("cut1"))
    joints = recipes.drop("base").join(joints, "conv", "left").join(cuts, ["conv", "head"], "left")
    tails = turns.join(joints, "conv").where("place > head").withColumn("shift", F.coalesce("length", F.lit(0)) - F.col("head"))
    empty = [F.lit(0).cast("bigint").alias(c) for c in ("place", *runs, "x0", "x1")]
    roots = recipes.select("conv", *empty, F.lit(b"").alias("digest"), F.lit(0).cast("bigint").alias("chars"))
    return stored(roots.union(heads.select(columns)).union(_appended(tails).select(columns)), "prefixes")


def _sums_below(prefixes: DataFrame, owned: DataFrame) -> DataFrame:
    """`prefixes` with the sums of `leaf` and `saved` over the nodes that the
    conversation owns from this place on."""
    piece = F.floor(F.col("place") / SLICE).alias("piece")
    rows = prefixes.join(owned, ["conv", "place"], "left").select("*", piece)
    onward = Window.partitionBy("conv", "piece").orderBy(F.col("place").desc())
    later = Window.partitionBy("conv").orderBy(F.col("piece").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv", "piece").agg(F.sum("leaf").alias("l"), F.sum("saved").alias("s"))
    rest = pieces.select("conv", "piece", F.sum("l").over(later).alias("l"), F.sum("s").over(later).alias("s"))
    total = lambda own, more: F.coalesce(F.sum(own).over(onward), F.lit(0)) + F.coalesce(more, F.lit(0))
    return rows.join(rest.where("l > 0"), ["conv", "piece"], "left").select(
        "place", "p0", "p1", total("leaf", "l").alias("leaves"), total("saved", "s").alias("saved")
    )


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node's sorted list of ids."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in ("place", "p0", "p1", "ids")]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _members(done)
    if node:
        yield _members([(*node, digest.hexdigest())])


def _members(rows: list[tuple]) -> pa.RecordBatch:
    types = {"place": pa.int64(), "p0": pa.int64(), "p1": pa.int64(), "members": pa.string()}
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def prefix_trie(
    turns: DataFrame,
    recipes: DataFrame,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct prefix of the conversations that `recipes (conv,
    base, head)` rebuild from `turns`; see `rebuilt_prefixes`.

    Turns are ordered by `turn`, null first and equal ones by a digest of
    their content; a null role or text is empty. Turns of no conversation
    (null) are left out, and conversations without a recipe serve as a base
    only. Without recipes there is no row, else the root is one.

    Returns `conv_id` (the smallest member's), `depth`, `parent_conv_id`,
    `n_convs`, `n_children`, `n_leaves` (nodes without children in the
    subtree), `saved_tokens` (over the subtree: code points of a node's last
    text for every member but one) and `ends_sha256` (of the comma-joined ids
    of the conversations that end here).

    Every node is owned by its smallest member, whose later prefixes it owns
    too. So sums over subtrees are sums over members, each counting what it
    owns from there on, in one pass instead of one per level.
    """
    prefixes = rebuilt_prefixes(turn_prefixes(turns, conv, turn, role, text), recipes)
    key = ["place", "p0", "p1"]
    differ = F.raise_error(F.lit("two different prefixes have one fingerprint"))
    nodes = stored(
        prefixes.groupBy(*key).agg(
            F.when(F.min("digest") == F.max("digest"), F.min("conv")).otherwise(differ).alias("conv"),
            F.count(F.lit(1)).alias("n_convs"),
            F.max("up0").alias("up0"),
            F.max("up1").alias("up1"),
            F.max("chars").alias("chars"),
        ),
        "nodes",
    )
    inner = nodes.where("place > 0")
    children = inner.groupBy((F.col("place") - 1).alias("place"), F.col("up0").alias("p0"), F.col("up1").alias("p1")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    found = stored(nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    owned = found.select(
        "conv",
        "place",
        F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    below = _sums_below(prefixes.select("conv", *key), owned).groupBy(*key).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    ends = prefixes.groupBy("conv").agg(F.max_by(F.struct(*key), "place").alias("end"))
    ids = F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string"))
    members = (
        ends.groupBy(*[f"end.{k}" for k in key], F.floor(F.col("conv") / SLICE).alias("piece"))
        .agg(F.array_join(ids, ",").alias("ids"))
        .repartition(*key)
        .sortWithinPartitions(*key, "piece")
        .mapInArrow(_hash_members, "place bigint, p0 bigint, p1 bigint, members string")
    )
    parents = found.select(
        (F.col("place") + 1).alias("place"), F.col("p0").alias("up0"), F.col("p1").alias("up1"), F.col("conv").alias("parent_conv_id")
    )
    return (
        found.join(below, key)
        .join(members, key, "left")
        .join(parents, ["place", "up0", "up1"], "left")
        .select(
            F.col("conv").alias("conv_id"),
            F.col("place").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("members", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
