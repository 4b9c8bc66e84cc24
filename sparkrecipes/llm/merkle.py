"""A manifest of hashes that proves which rows a published dataset holds.

Every row is a leaf. The leaves of a group, and then the groups, are hashed
pairwise into one root, so a root alone vouches for the whole dataset and a
few hashes prove that a row belongs to it. Only every few levels of the tree
are stored. A proof needs the nodes in between as well: they are computed
again from the stored level below, one small aligned subtree at a time, and
dropped once the proofs of its leaves are made.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.llm.common import let, stored
from sparkrecipes.operators.ordering import number_rows


def digest(value: Column) -> Column:
    """Lowercase hexadecimal SHA-256."""
    return F.sha2(value.cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: every value as its number of UTF-8 bytes, a colon and
    the value, or `-` for null, so that no two rows give the same input."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _parents(nodes: Column) -> Column:
    """One level up: digests of every two consecutive nodes, or of a last one."""
    firsts = F.filter(nodes, lambda _, i: i % 2 == 0)
    return F.transform(firsts, lambda node, i: digest(F.concat(node, F.coalesce(F.get(nodes, 2 * i + 1), F.lit("")))))


def _levels(nodes: Column, height: Column, most: int) -> Column:
    """The nodes and `height` levels above them, `most` at the most."""
    steps = F.slice(F.array(*[F.lit(i) for i in range(most)]), F.lit(1), height)
    start = F.array(nodes).cast("array<array<string>>")
    return F.aggregate(steps, start, lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))


def _path(levels: Column, place: Column) -> Column:
    """For a node of the lowest level its sibling on every level below the
    top: `left`, whether it stands left of the path, and `node`, null if the
    path's node is alone."""

    def step(nodes: Column, level: Column) -> Column:
        at = F.call_function("shiftright", place, level)
        return F.struct((at % 2 == 1).alias("left"), F.get(nodes, at + F.lit(1) - 2 * (at % 2)).alias("node"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(
        path,
        leaf,
        lambda node, s: digest(F.concat_ws("", F.when(s["left"], s["node"]), node, F.when(~s["left"], s["node"]))),
    )


class Tree(NamedTuple):
    """Stored levels, lowest first; each has one row per aligned subtree:
    `group`, `subtree`, `height`, its `nodes` and what came with them in
    `rows`. `roots` has `group, root`."""

    stored_levels: list[DataFrame]
    roots: DataFrame
    levels_per_store: int


def build_tree(leaves: DataFrame, levels_per_store: int = 6) -> Tree:
    """Hash the nodes of `leaves (group, place, node, row)` up to one root per
    group, which may be null; places count from 0 without gaps. Every
    `levels_per_store`-th level is stored; `row` is stored with its leaf."""
    width = 1 << levels_per_store
    # Levels up to a single node: the binary digits of the last place.
    height = F.when(F.max("place") > 0, F.length(F.bin(F.max("place")))).otherwise(0)
    sizes = stored(leaves.groupBy(F.col("group").alias("_group")).agg(height.alias("_height")), "merkle")
    level, levels = leaves, []
    while True:
        inside = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
        subtrees = (
            level.groupBy("group", F.floor(F.col("place") / width).alias("subtree"))
            .agg(inside.alias("inside"))
            .join(sizes, F.col("group").eqNullSafe(F.col("_group")))
        )
        left = F.greatest(F.col("_height") - levels_per_store * len(levels), F.lit(0))
        columns = F.least(left, F.lit(levels_per_store)).alias("height"), "inside.node", "inside.row"
        levels.append(stored(subtrees.select("group", "subtree", *columns).toDF("group", "subtree", "height", "nodes", "rows"), "merkle"))
        top = F.element_at(_levels(F.col("nodes"), F.col("height"), levels_per_store), -1)[0]
        level = levels[-1].select("group", F.col("subtree").alias("place"), top.alias("node"), F.lit(0).alias("row"))
        if levels[-1].where("subtree > 0").isEmpty():
            return Tree(levels, stored(level.select("group", F.col("node").alias("root")), "merkle"), levels_per_store)


def proofs(tree: Tree, above: DataFrame | None = None) -> DataFrame:
    """`group, place, node, row, path` for every leaf: the siblings up to its
    group's root, followed by the group's own in `above (group, path)`.

    Works from the top store down. A subtree's path is found once and handed
    to the nodes below it, so a proof is put together in the task that holds
    the leaf's subtree, and proofs are never shuffled.
    """
    paths = None if above is None else above.withColumn("place", F.lit(0))
    for level in reversed(tree.stored_levels):
        rows = level
        up = F.array().cast("array<struct<left:boolean,node:string>>")
        if paths is not None:
            upper = paths.select(F.col("group").alias("_group"), F.col("place").alias("_place"), F.col("path").alias("_up"))
            rows = rows.join(upper, F.col("group").eqNullSafe(F.col("_group")) & (F.col("subtree") == F.col("_place")))
            up = F.col("_up")
        found = let(
            _levels(F.col("nodes"), F.col("height"), tree.levels_per_store),
            lambda levels: F.transform("nodes", lambda _, k: F.concat(_path(levels, k), up)),
        )
        each = F.arrays_zip("nodes", "rows", found.alias("paths"))
        paths = rows.select("group", "subtree", F.posexplode(each).alias("k", "leaf")).select(
            "group",
            (F.col("subtree") * (1 << tree.levels_per_store) + F.col("k")).alias("place"),
            F.col("leaf.nodes").alias("node"),
            F.col("leaf.rows").alias("row"),
            F.col("leaf.paths").alias("path"),
        )
    return paths


def audit(
    docs: DataFrame, key: str, group: str, fields: Sequence[str], received: Mapping[str, str], levels_per_store: int = 6
) -> DataFrame:
    """Publish a manifest of `docs` and check a received copy against it.

    `fields` are hashed, in that order. `received` names for some of them the
    column that holds the value received; the others arrived as they were.
    Leaves are ordered by `key` within each value of `group` (equal keys by
    digest), and groups by their value, null first.

    Returns for every row `key`, `leaf`, `subroot`, `root`, `path` (siblings
    up to the root), `folded_root` (what the received values and the path lead
    to) and `verified`. An empty table has no root. Other columns play no part.
    """
    values = [F.col(f) for f in fields]
    arrived = [F.col(received.get(f, f)) for f in fields]
    changed = F.lit(False)
    for f, name in received.items():
        changed |= ~F.col(f).eqNullSafe(F.col(name))
    rows = docs.select(
        F.col(group).alias("group"),
        F.col(key).alias("key"),
        leaf_digest(values).alias("node"),
        F.when(changed, leaf_digest(arrived)).alias("arrived"),
    )
    placed = number_rows(rows, ["key", "node"], within=["group"], name="place")
    tree = build_tree(placed.select("group", "place", "node", F.struct("key", "arrived").alias("row")), levels_per_store)
    tops = number_rows(tree.roots, [F.col("group").asc_nulls_first()], name="place")
    top_leaves = tops.select(F.lit(0).alias("group"), "place", F.col("root").alias("node"), F.struct(F.col("group").alias("of")).alias("row"))
    top = build_tree(top_leaves, levels_per_store)
    above = stored(
        proofs(top).join(top.roots, "group").select(F.col("row.of").alias("group"), F.col("node").alias("subroot"), "root", "path"),
        "merkle",
    )
    known = above.select(F.col("group").alias("_of"), "subroot", "root")
    folded = fold(F.coalesce("row.arrived", "node"), F.col("path"))
    return (
        proofs(tree, above)
        .join(known, F.col("group").eqNullSafe(F.col("_of")))
        .select(F.col("row.key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
