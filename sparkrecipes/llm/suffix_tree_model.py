"""Scoring texts with a probabilistic suffix tree.

The model predicts a text byte by byte from contexts of varying length. All
training texts are counted. A longer context stays in the tree only if what
follows it differs clearly from what follows its suffix (the counts times the
Kullback-Leibler divergence reach a threshold); its predictions are smoothed
with those of the suffix. The tree becomes a table of states, the longest
suffixes in the tree, so scoring takes one look-up a byte.

Texts are read as words, divided by single blanks, and an end. Next to the
model's score, texts get a unigram baseline from exact word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from sparkrecipes.llm.arrays import LOWER, PART_BYTES, WHITE_SPACE, parts, word_hashes, word_places
from sparkrecipes.llm.automata import pieces
from sparkrecipes.llm.common import stored

DEPTH = 6
START, BLANK, END = 0, 32, 255
END_TOKEN = np.uint64(0xE0D)


def _stream(bounds: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes as the model reads them, and their bounds."""
    empty = np.flatnonzero(np.diff(word_bounds) == 0)
    starts = np.insert(starts, word_bounds[empty], bounds[empty])
    ends = np.insert(ends, word_bounds[empty], bounds[empty])
    words = np.diff(word_bounds)
    words[empty] = 1
    size = ends - starts + 1
    after = np.cumsum(size)
    at = np.arange(after[-1]) - np.repeat(after - size - starts, size)
    out = np.maximum(LOWER[data[np.minimum(at, len(data) - 1)]], 1) if len(data) else np.zeros(len(at), np.uint8)
    out[after - 1] = BLANK
    text_ends = after[np.cumsum(words) - 1]
    out[text_ends - 1] = END
    return out, np.concatenate([[0], text_ends])


def _contexts(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every byte with the `DEPTH` bytes before it, packed in one number, the
    byte itself last."""
    since = np.arange(len(stream)) - np.repeat(bounds[:-1], np.diff(bounds))
    packed = stream.astype(np.int64)
    for k in range(1, DEPTH + 1):
        before = np.zeros(len(stream), np.int64)
        before[k:] = stream[:-k]
        packed |= np.where(since >= k, before, START) << (8 * k)
    return packed


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(place, np.concatenate(counts), len(unique)).astype(np.int64)


def _counted(texts: DataFrame, text: str, words: bool) -> DataFrame:
    """`key, n`: all word hashes, or all packed contexts, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, bounds, data in parts(batch.column(text)):
                starts, ends, word_bounds = word_places(bounds, data, WHITE_SPACE)
                if words:
                    found = np.append(word_hashes(data, starts, ends), np.full(len(bounds) - 1, END_TOKEN)).view(np.int64)
                else:
                    found = _contexts(*_stream(bounds, data, starts, ends, word_bounds))
                for seen, new in zip((keys, counts), np.unique(found, return_counts=True)):
                    seen.append(new)
                if sum(map(len, keys)) > 1 << 20:
                    keys, counts = ([x] for x in _summed(keys, counts))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(keys, counts)], names=["key", "n"])

    return texts.select(text).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """The tree as a table: for each state and byte code the next state's row
    and the log10 probability of the byte."""

    codes: np.ndarray
    following: np.ndarray
    scores: np.ndarray

    def score(self, stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each text."""
        steps, owner = pieces(bounds, self.codes[stream], 512, DEPTH)
        row = np.zeros(len(owner), np.int64)
        total = np.zeros(len(owner))
        for k, codes in enumerate(steps):
            at = row + codes
            if k >= DEPTH:
                total += self.scores[at]
            row = self.following[at]
        return np.bincount(owner, total, len(bounds) - 1)


def learn_suffix_tree(
    texts: DataFrame, text: str = "text", min_share: float = 1e-5, min_divergence: float = 5.0
) -> SuffixTree:
    """Learn the tree from all of `texts`.

    Contexts rarer than `min_share` of all bytes are left out, so at most
    `1 / min_share` of each length reach the driver, however many texts there
    are. `min_divergence` is in nats times occurrences.
    """
    counts = stored(_counted(texts, text, words=False), "suffix-tree")
    total = counts.agg(F.sum("n")).first()[0] or 0
    by_length = F.explode(
        F.array(*[
            F.struct(F.lit(d).alias("d"), F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * d) - 1)).alias("context"))
            for d in range(DEPTH + 1)
        ])
    )
    frequent = (
        counts.select(by_length.alias("c"), F.col("key").bitwiseAND(F.lit(255)).alias("byte"), "n")
        .groupBy("c.d", "c.context", "byte")
        .agg(F.sum("n").alias("n"))
        .groupBy("d", "context")
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("byte", "n")).alias("next"))
        .where(F.col("total") >= min_share * total)
        .orderBy("d", "context")
        .collect()
    )
    used = sorted({b for r in frequent if r["d"] == 0 for b, _ in r["next"]})
    codes = np.ones(256, np.int64)  # 1 stands for all bytes never seen
    codes[START] = 0
    codes[used] = np.arange(2, len(used) + 2)
    width = len(used) + 2
    root = np.full(width, 0.5)
    known: dict[bytes, np.ndarray] = {}
    for r in frequent:
        n = np.zeros(width)
        n[codes[[b for b, _ in r["next"]]]] = [c for _, c in r["next"]]
        context = int(r["context"]).to_bytes(DEPTH, "big")[DEPTH - r["d"] :]
        if not context:
            known[b""] = (n + root) / (n.sum() + 0.5 * 256)
            continue
        suffix = context[1:]
        while suffix not in known:
            suffix = suffix[1:]
        expected = known[suffix]
        seen = n > 0
        if (n[seen] * np.log(n[seen] / n.sum() / expected[seen])).sum() >= min_divergence:
            known[context] = (n + seen.sum() * expected) / (n.sum() + seen.sum())
    known.setdefault(b"", np.full(width, 1 / 256))
    # States are the contexts and their beginnings, shortest first.
    states = sorted({c[:k] for c in known for k in range(len(c) + 1)}, key=lambda s: (len(s), s))
    place = {s: i for i, s in enumerate(states)}
    following = np.zeros((len(states), width), np.int64)
    scores = np.zeros((len(states), width), np.float32)
    for i, state in enumerate(states):
        if state:
            suffix = state[1:]
            while suffix not in place:
                suffix = suffix[1:]
            following[i] = following[place[suffix]]
            scores[i] = scores[place[suffix]]
        if state in known:
            scores[i] = np.log10(known[state])
        for byte in (START, *used):
            to = place.get(state + bytes([byte]))
            if to is not None:
                following[i, codes[byte]] = to * width
    scores[:, 0] = 0  # what lies outside a text costs nothing
    return SuffixTree(codes, following.astype(np.int32).ravel(), scores.ravel())


def score_texts(
    docs: DataFrame, training: Column, text: str = "text", frequent_words: int = 500_000
) -> DataFrame:
    """Score every row of `docs`, learning from those where `training` holds.

    Returns `record` (the whole row), `n_tokens` (words and one end),
    `n_known` (tokens that occur in training texts), `train_tokens`,
    `base_score` (log10 probability under smoothed word frequencies) and
    `score` (under the suffix tree). A-Z are lower-cased; words are divided
    by white space; a null text is an end only. Counts of the
    `frequent_words` commonest words go to every task; the other words of
    each text are looked up by a join.
    """
    spark = docs.sparkSession
    texts = docs.where(training)
    tree = learn_suffix_tree(texts, text)
    counts = stored(_counted(texts, text, words=True), "suffix-tree")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # The lowest count from which at most `frequent_words` words remain.
    least, words = 1 << 62, 0
    steps = F.floor(F.log2("n") * 4)
    for step, low, many in counts.groupBy(steps.alias("s")).agg(F.min("n"), F.count(F.lit(1))).orderBy(F.desc("s")).collect():
        words += many
        if words > frequent_words:
            break
        least = low
    common = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(common.column("key").to_numpy())
    model = spark.sparkContext.broadcast(
        (tree, common.column("key").to_numpy()[order], common.column("n").to_numpy()[order])
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known, n = model.value
        for batch in batches:
            columns = [[], [], [], [], []]
            for _, bounds, data in parts(batch.column("text"), PART_BYTES // 2):
                starts, ends, word_bounds = word_places(bounds, data, WHITE_SPACE)
                found = np.append(word_hashes(data, starts, ends), END_TOKEN).view(np.int64)
                place = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                common = known[place] == found if len(known) else np.zeros(len(found), bool)
                worth = np.log10(np.where(common, n[place] if len(n) else 0, 0) + 0.5) * (common | (len(known) == 0))
                texts = len(bounds) - 1
                owner = np.repeat(np.arange(texts), np.diff(word_bounds))
                rare = ~common[:-1]
                columns[0].append(np.diff(word_bounds) + 1)
                columns[1].append(np.bincount(owner, common[:-1], texts).astype(np.int64) + common[-1])
                columns[2].append(np.bincount(owner, worth[:-1], texts) + worth[-1])
                columns[3].append(tree.score(*_stream(bounds, data, starts, ends, word_bounds)))
                columns[4].append(
                    pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=texts))]).astype(np.int32),
                        found[:-1][rare],
                    )
                )
            if len(batch):
                rest = batch.drop_columns(["text"])
                arrays = [pa.array(np.concatenate(c)) for c in columns[:4]] + [pa.concat_arrays(columns[4])]
                yield pa.RecordBatch.from_arrays([*rest.columns, *arrays], names=schema.names)

    plain = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(docs[text], F.lit("")).alias("text"),
    )
    schema = StructType([
        *plain.drop("text").schema,
        StructField("n_tokens", LongType()),
        StructField("known", LongType()),
        StructField("worth", DoubleType()),
        StructField("score", DoubleType()),
        StructField("rare", ArrayType(LongType())),
    ])
    scored = stored(plain.mapInArrow(score, schema), "suffix-tree")
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(counts, "key", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    )
    each = F.log10(F.lit(tokens + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "record",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("worth") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )
