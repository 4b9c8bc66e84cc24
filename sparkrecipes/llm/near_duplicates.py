"""Near-duplicate texts by Order MinHash, checked by alignment.

A text's five-word shingles are numbered by occurrence, so that repeats
count. For each of several hash functions the sketch takes the few lowest
shingles and keeps them in text order. Two texts agree on such a tuple only
if they share the shingles in the same order, which follows their edit
similarity rather than their vocabulary. Texts that agree on a tuple are
compared: their shared shingles are aligned within a band, and the texts are
near duplicates if aligned shingles make up enough of all they have.

Sketches find most links at little cost, but can miss some. What they leave
apart is therefore also looked up by its rarest shingles: two texts that are
similar enough can't differ in all of those.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sparkrecipes.llm.arrays import PUNCTUATION, mix, parts, windows, word_hashes, word_places
from sparkrecipes.llm.common import stored, stored_narrow
from sparkrecipes.llm.components import connected_groups
from sparkrecipes.session import work_folder

SHINGLE = 5
HASHES = 20
TUPLE = 4
# Slots that count how common shingles are; 8 MB of counts go to every task.
SLOTS = 1 << 20
# A text is sent once for so many others that it is compared with.
TOGETHER = 256
# A quick round is worth another one if it links one in so many pairs.
WORTHWHILE = 100
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _numbered(h: np.ndarray) -> np.ndarray:
    """The shingles with repeats told apart by their occurrence."""
    order = np.argsort(h, kind="stable")
    ordered = h[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if new.all():
        return h
    at = np.arange(len(h))
    out = np.empty_like(h)
    out[order] = mix(ordered + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64))
    return out


def _shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's numbered shingles in text order; a text of fewer than five
    words has one of them all, a text without words none."""
    for _, bounds, data in parts(column):
        starts, ends, word_bounds = word_places(bounds, data, PUNCTUATION)
        hashes = word_hashes(data, starts, ends)
        grams, gram_bounds = windows(hashes, word_bounds, SHINGLE)
        for i in range(len(bounds) - 1):
            words = hashes[word_bounds[i] : word_bounds[i + 1]]
            if 0 < len(words) < SHINGLE:
                yield windows(words, np.array([0, len(words)]), len(words))[0]
            else:
                yield _numbered(grams[gram_bounds[i] : gram_bounds[i + 1]])


def _sketch(shingles: np.ndarray) -> list[int]:
    if not len(shingles):
        return []
    size = min(TUPLE, len(shingles))
    out = []
    step = max(1, (1 << 20) // len(shingles))
    for k in range(0, HASHES, step):
        ranked = shingles[None, :] * _SEEDS[k : k + step, None]
        lowest = np.sort(np.argpartition(ranked, size - 1, axis=1)[:, :size], axis=1)
        key = np.zeros(len(ranked), np.uint64)
        for j in range(size):
            key = mix(key + shingles[lowest[:, j]])
        out.append(key.view(np.int64))
    return np.concatenate(out).tolist()


def _longest_rising(places: np.ndarray) -> int:
    """Length of the longest rising subsequence."""
    from bisect import bisect_left

    if (places[1:] > places[:-1]).all():
        return len(places)
    ends: list[int] = []
    for p in places.tolist():
        at = bisect_left(ends, p)
        ends[at : at + 1] = [p]
    return len(ends)


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned shared shingles over all distinct ones, exact from `least` up.

    Texts that similar differ by few shingles, so shared shingles further
    apart than that are outside the band and can't be part of the alignment.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not len(a):
        return 0.0
    _, at, place = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) * (len(a) + len(b))
    near = np.abs(at - place) <= band
    order = np.argsort(at[near])
    shared = _longest_rising(place[near][order])
    return shared / (len(a) + len(b) - shared)


def _slots(shingles: np.ndarray, n: int) -> np.ndarray:
    return (shingles & np.uint64(n - 1)).astype(np.int64)


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How many shingles of all `texts` fall into each of `SLOTS` slots."""
    width = 1 << 13

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for shingles in _shingles(batch.column("text")):
                np.add.at(total, _slots(shingles, SLOTS), 1)
        # Counts are low: apart from the others, their high bytes take no room.
        planes = [part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in total.reshape(-1, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(planes))), pa.array(planes)], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, planes in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(planes.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
                total[part] = total.get(part, 0) + counts.astype(np.int64)
        sums = pa.array([t.tobytes() for t in total.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), sums], names=["part", "counts"])

    schema = "part bigint, counts binary"
    out = np.zeros((SLOTS // width, width), np.int64)
    for part, counts in texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def _rarest(shingles: np.ndarray, frequencies: np.ndarray, least: float) -> np.ndarray:
    """The shingles of which a text that is similar enough has at least one
    among its own rarest, rarest first.

    That holds for any order that is the same for all texts. With the rarest
    first, few texts meet that have no more in common.
    """
    size = min(len(shingles), int((1 - least) * len(shingles) + 1e-6) + 1)
    return shingles[np.lexsort((shingles, frequencies[_slots(shingles, len(frequencies))]))[:size]]


def _by_rarest(texts: DataFrame, least: float) -> DataFrame:
    """`tuple, row, length, place` for the rarest shingles of the distinct
    `texts`, as far as several of them have them among theirs."""
    frequencies = _frequencies(texts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _rarest(s, frequencies, least).view(np.int64)) for s in _shingles(batch.column("text"))]
            lengths = pa.array([n for n, _ in found], pa.int64())
            rarest = pa.array([r for _, r in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lengths, rarest], names=["row", "length", "rarest"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch's last row waits for the next batch, which tells if it is alone.
        last, joined = None, False
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks().to_batches()[0]
            key = rows.column("tuple").to_numpy()
            same = np.concatenate([[joined], key[1:] == key[:-1]])
            yield rows.slice(0, len(rows) - 1).filter(pa.array(same[:-1] | same[1:]))
            last, joined = rows.slice(len(rows) - 1), bool(same[-1])
        if joined:
            yield last

    return (
        texts.select("row", "text")
        .mapInArrow(pick, "row bigint, length bigint, rarest array<bigint>")
        .select("row", "length", F.posexplode("rarest").alias("place", "tuple"))
        .select("tuple", "row", "length", "place")
        .repartition("tuple")
        .sortWithinPartitions("tuple")
        .mapInArrow(met, "tuple bigint, row bigint, length bigint, place int")
    )


def _apart(met: DataFrame, least: float) -> DataFrame:
    """All pairs `a < b` of rows from different groups that share a `tuple`
    and can still be similar enough.

    Rows outside a tuple's largest group are joined with all of the tuple, so
    that no more than twice the pairs sought are looked at.
    """
    sizes = met.groupBy("tuple", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("tuple").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count(F.lit(1)).alias("groups"))
    left = met.join(largest.where("groups > 1"), "tuple").where("group != largest").alias("l")
    # Of the first shared shingle in the common order, all other shared ones come after.
    shared = F.least(F.col("l.length") - F.col("l.place"), F.col("r.length") - F.col("r.place"))
    enough = shared >= F.lit(least / (1 + least)) * (F.col("l.length") + F.col("r.length")) - 1e-6
    once = (F.col("r.group") == F.col("l.largest")) | (F.col("l.row") < F.col("r.row"))
    return (
        left.join(met.alias("r"), (F.col("l.tuple") == F.col("r.tuple")) & (F.col("l.group") != F.col("r.group")) & once & enough)
        .select(F.least("l.row", "r.row").alias("a"), F.greatest("l.row", "r.row").alias("b"))
    )


def _alike_in_length(a: str, b: str, least: float) -> Column:
    """False where the numbers of shingles alone rule out `least`."""
    return F.least(a, b) >= F.lit(least) * F.greatest(a, b)


def _compared(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The rows `a, b` of `pairs` whose texts are near duplicates.

    `texts` is bucketed by row, so looking a text up moves no other texts.
    Many `a` may share one `b`, up to a large part of the corpus. Such a `b`
    is copied and its `a` are dealt over the copies, so no task gets them all.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                both = zip(_shingles(some.column("text_a")), _shingles(some.column("text_b")))
                alike = pa.array([similarity(a, b, least) >= least for a, b in both], pa.bool_())
                yield some.select(["a", "b"]).filter(alike)

    copies = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).cast("int").alias("copies"))
    several = copies.where("copies > 1")
    dealt = pairs.join(several, "b", "left").select(
        "a", "b", F.pmod(F.xxhash64("a"), F.coalesce("copies", F.lit(1))).cast("int").alias("copy")
    )
    others = texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")).join(copies, "b")
    others = others.select("b", "text_b", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return (
        dealt.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
        .join(others, ["b", "copy"])
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def _neighbours(agreed: DataFrame, following: Column, least: float) -> DataFrame:
    """Pairs `a < b` of rows from different groups that are next to each other
    among those with one `tuple`, in the order of `following`.

    The rows are sorted as a whole, which splits a tuple that very many rows
    share over several tasks.
    """
    columns = ["tuple", "row", "group", "length"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((len(columns), 0), np.int64)
        for batch in batches:
            rows = np.concatenate([last, [batch.column(c).to_numpy() for c in columns]], axis=1)
            last = rows[:, -1:]
            key, row, group, length = rows
            fit = np.minimum(length[1:], length[:-1]) >= least * np.maximum(length[1:], length[:-1])
            at = np.flatnonzero((key[1:] == key[:-1]) & (group[1:] != group[:-1]) & fit)
            a, b = np.minimum(row[at], row[at + 1]), np.maximum(row[at], row[at + 1])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (
        agreed.select(*columns, following.alias("following"))
        .repartitionByRange("tuple", "following", "row")
        .sortWithinPartitions("tuple", "following", "row")
        .select(columns)
        .mapInArrow(pair, "a bigint, b bigint")
    )


def _bucketed(texts: DataFrame, name: str) -> DataFrame:
    """`texts` stored as the table `name` in the shared work folder, bucketed
    by row."""
    spark = texts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_folder(spark, "near-duplicates")
    texts.write.bucketBy(buckets, "row").option("path", path).option("compression", "zstd").saveAsTable(name)
    return spark.table(name)


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8
) -> DataFrame:
    """Every row of `docs` with its class of exact and near copies.

    Returns `record` (the whole row), `class_key` (the lowest key in the
    class) and `first`, true for one row of each class: the one with the
    lowest key. Words are runs of letters and digits, case ignored. Texts
    without words, null ones included, are in no class but their own.

    Equal texts are compared once. Each text is first compared with the
    likeliest original among those it agrees with. Later rounds compare
    only texts of different groups: with the other originals, and with those
    next to them in the order of their sketches, until a round finds few new
    links; then with those next to them by length among texts with the same
    rare shingle. The work so far follows the number of texts, not of pairs.
    The last round compares all texts that are still in different groups and
    could be similar enough by their rarest shingles, so no link is missed.
    """
    plain = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
        docs[key].alias("key"),
        F.coalesce(docs[text], F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    ).select("*", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_sketch(s), len(s)) for s in _shingles(batch.column("text"))]
            sketches = pa.array([s for s, _ in found], pa.list_(pa.int64()))
            lengths = pa.array([n for _, n in found], pa.int64())
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, sketches, lengths], names=[*rest.schema.names, "sketch", "length"]
            )

    schema = StructType(
        [*plain.drop("text").schema, StructField("sketch", ArrayType(LongType())), StructField("length", LongType())]
    )
    rows = stored(plain.mapInArrow(sketch, schema), "near-duplicates")
    # One row of each distinct text stands for its copies.
    distinct = stored(
        rows.where(F.size("sketch") > 0)
        .groupBy("h1", "h2")
        .agg(F.min("row").alias("row"), F.first("sketch").alias("sketch"), F.first("length").alias("length")),
        "near-duplicates",
    )
    n_texts = distinct.count()
    sketched = distinct.select("row", "length", F.posexplode("sketch").alias("k", "tuple"))
    shared = sketched.groupBy("tuple").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    waiting = stored_narrow(sketched.join(shared, "tuple"), "near-duplicates", HASHES * n_texts)
    # Texts that agree with many others are the likeliest originals.
    weight = waiting.groupBy("row").agg(F.sum("n").alias("weight"))
    likeliest = waiting.join(weight, "row").groupBy("tuple").agg(F.max(F.struct("weight", "row", "length")).alias("likeliest"))
    originals = stored_narrow(
        waiting.join(likeliest, "tuple")
        .where((F.col("row") != F.col("likeliest.row")) & _alike_in_length("length", "likeliest.length", least))
        .groupBy(F.col("row").alias("a"), F.col("likeliest.row").alias("b"))
        .agg(F.count(F.lit(1)).alias("agreed")),
        "near-duplicates",
        HASHES * n_texts,
    )
    table = f"near_duplicate_texts_{uuid.uuid4().hex}"
    texts = _bucketed(
        # Distinct texts grow with the corpus: a merge join at any size.
        rows.join(distinct.select("row").hint("merge"), "row").select("row", F.coalesce(F.col("record")[text], F.lit("")).alias("text")),
        table,
    )
    rarest = stored(_by_rarest(texts, least), "near-duplicates")
    likely = originals.groupBy("a").agg(F.max(F.struct("agreed", "b"))["b"].alias("b"))
    first = stored_narrow(likely, "near-duplicates", n_texts)
    links = stored(_compared(first, texts, least), "near-duplicates")
    done = originals.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    turn, ways, linked = 0, ["sketches", "neighbours", "all"], True
    while ways:
        turn += 1
        if linked:
            groups = connected_groups(links)
            of_row = distinct.select("row").join(groups, "row", "left").select("row", F.coalesce("group", "row").alias("group"))
            grouped = stored_narrow(of_row, "near-duplicates", n_texts)
        of_tuple = (waiting if ways[0] == "sketches" else rarest).join(grouped, "row")
        several = of_tuple.groupBy("tuple").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        several = of_tuple.join(several.select("tuple"), "tuple")
        if ways[0] == "sketches":
            # The rest of the sketch gives the order, so neighbours agree on
            # more of it; every turn orders by another part.
            following = F.slice(F.concat("sketch", "sketch"), (F.col("k") + 3 * turn - 1) % HASHES + 1, 3)
            pairs = _neighbours(several.join(distinct.select("row", "sketch"), "row"), following, least)
        elif ways[0] == "neighbours":
            pairs = _neighbours(several, F.col("length"), least)
        else:
            pairs = _apart(stored(several, "near-duplicates"), least)
        pairs = pairs.distinct().join(done, ["a", "b"], "left_anti")
        if turn == 1:
            group_a = grouped.select(F.col("row").alias("a"), F.col("group").alias("group_a"))
            group_b = grouped.select(F.col("row").alias("b"), F.col("group").alias("group_b"))
            apart = originals.join(group_a, "a").join(group_b, "b").where("group_a != group_b")
            pairs = pairs.union(apart.select("a", "b").join(first, ["a", "b"], "left_anti"))
        if ways[0] == "all":
            pairs = stored(pairs, "near-duplicates")
        else:
            pairs = stored_narrow(pairs, "near-duplicates", HASHES * n_texts)
        alike = stored(_compared(pairs, texts, least), "near-duplicates")
        links = links.union(alike)
        done = done.union(pairs)
        n_alike = alike.count()
        linked = n_alike > 0
        if ways[0] == "all" or n_alike * WORTHWHILE <= pairs.count():
            ways = ways[1:]
    if linked:
        groups = connected_groups(links)
    docs.sparkSession.sql(f"DROP TABLE {table}")
    groups = groups.withColumnRenamed("row", "same")
    of_text = distinct.select("h1", "h2", F.col("row").alias("same"))
    placed = (
        rows.select("row", "key", "h1", "h2")
        .join(of_text, ["h1", "h2"], "left")
        .join(groups, "same", "left")
        .select("row", "key", F.coalesce("group", "same", "row").alias("group"))
    )
    placed = stored(placed, "near-duplicates")
    lowest = placed.groupBy("group").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("lowest"))
    classes = placed.join(lowest, "group").select(
        "row", F.col("lowest.key").alias("class_key"), (F.col("row") == F.col("lowest.row")).alias("first")
    )
    return rows.select("row", "record").join(classes, "row").drop("row")
