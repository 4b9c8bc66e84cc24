"""Toxicity by the nearest labelled examples.

A text is compared with a bounded set of labelled examples by the cosine of
their TF-IDF vectors, and the closest ones vote. An inverted index over the
examples, cut into blocks, keeps for every term its highest weight in each
block. From these follows the most that any example of a block can reach, so
most blocks are never opened, and yet the closest examples are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkrecipes.llm.arrays import PUNCTUATION, mix, parts, windows, word_hashes, word_places

BLOCK = 32
# Term counts weighed at once, which bounds a task's memory.
CHUNK = 20_000


def term_counts(column: pa.Array, terms: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """`first, n, doc, term, count` for parts of `n` texts: how often text
    `first + doc` has each of its words. `term` is the word's hash, or its
    place in the sorted `terms`, and then other words are left out."""
    for first, bounds, data in parts(column):
        starts, ends, word_bounds = word_places(bounds, data, PUNCTUATION)
        words = word_hashes(data, starts, ends)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
            known = terms[place] == words if len(terms) else np.zeros(len(words), bool)
            doc, words = doc[known], place[known]
        order = np.lexsort((words, doc))
        doc, words = doc[order], words[order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (words[1:] != words[:-1])][: len(doc)])
        yield first, len(bounds) - 1, doc[new], words[new], np.diff(np.r_[new, len(doc)])


class Examples(NamedTuple):
    """Labelled texts; `weights` are the labelled rows that each stands for."""

    keys: list
    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def without_near_copies(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Places of the texts left when near copies under one label count once.

    Texts sharing one of four MinHash values over five-word windows count as
    copies; each such value equals with a chance of the windows shared.
    """
    seen, kept = set(), []
    for first, bounds, data in parts(texts):
        starts, ends, word_bounds = word_places(bounds, data, PUNCTUATION)
        hashes, window_bounds = windows(word_hashes(data, starts, ends), word_bounds, 5)
        lanes = [mix(hashes + np.uint64(lane)) for lane in range(4)]
        for i, (a, b) in enumerate(zip(window_bounds[:-1], window_bounds[1:]), first):
            marks = {(int(labels[i]), k, int(lane[a:b].min())) for k, lane in enumerate(lanes)} if b > a else set()
            if not marks & seen:
                kept.append(i)
            seen |= marks
    return np.array(kept, np.int64)


def pick_examples(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int = 2048, max_bytes: int = 20_000
) -> Examples:
    """Up to `per_label` different texts of each label, 0 and 1, of up to
    `max_bytes`, chosen by a hash of the text and without near copies, whose
    words would all seem telling. Only hashes are compared; the texts of the
    chosen rows are fetched afterwards."""
    rows = (
        docs.where(F.octet_length(text) <= max_bytes)
        .select(key, F.xxhash64(text).alias("_hash"))
        .join(labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label")), key)
        .groupBy("_label", "_hash")
        .agg(F.min(key).alias(key), F.count(F.lit(1)).alias("_rows"))
    )
    totals = {r["_label"]: r["n"] for r in rows.groupBy("_label").agg(F.sum("_rows").alias("n")).collect()}
    chosen = [rows.where(F.col("_label") == y).orderBy("_hash").limit(per_label) for y in (0, 1)]
    found = (
        docs.select(key, text)
        .join(F.broadcast(chosen[0].union(chosen[1])), key)
        .dropDuplicates([key, "_label"])
        .orderBy("_label", "_hash")
        .select(key, text, "_label")
        .collect()
    )
    texts, y = pa.array([r[text] for r in found], pa.string()), np.array([r["_label"] for r in found], np.int64)
    kept = without_near_copies(texts, y)
    texts, y = texts.take(pa.array(kept)), y[kept]
    stands_for = np.array([totals.get(k, 0) / max((y == k).sum(), 1) for k in (0, 1)])
    return Examples([found[i][key] for i in kept], texts, y, stands_for[y])


def telling_terms(examples: Examples, least_g: float = 24.0) -> np.ndarray:
    """Hashes of the words that occur under one label more often than chance
    explains, by a G-test; 24 leaves one word in a million to chance. Other
    words say nothing about the label and would drown these."""
    rows = [(first + doc, term) for first, _, doc, term, _ in term_counts(examples.texts)]
    if not rows or len(set(examples.labels.tolist())) < 2:
        return np.zeros(0, np.uint64)
    doc, term = (np.concatenate(c) for c in zip(*rows))
    terms, at = np.unique(term, return_inverse=True)
    found = np.stack([np.bincount(at[examples.labels[doc] == y], minlength=len(terms)) for y in (0, 1)])
    expected = found.sum(0) * np.bincount(examples.labels, minlength=2)[:, None] / len(examples.labels)
    g = 2 * (found * np.log(np.maximum(found, 1) / expected)).sum(0)
    return terms[g >= least_g]


def document_frequencies(docs: DataFrame, text: str, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the texts themselves.
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for *_, term, _ in term_counts(batch.column(0), terms):
                total[:-1] += np.bincount(term, minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    found = np.zeros(len(terms) + 1, np.int64)
    for term, n in docs.select(text).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return int(found[-1]), found[:-1]


class BlockMaxIndex:
    """TF-IDF vectors of unit length, by term and block of examples."""

    def __init__(self, texts: pa.Array, terms: np.ndarray, n_docs: int, in_docs: np.ndarray):
        self.terms = terms
        self.idf = np.log(1 + n_docs / np.maximum(in_docs, 1))
        found = [(first + doc, term, weight) for first, doc, term, weight in self._vectors(texts)]
        doc, term, weight = (np.concatenate(c) for c in zip(*found)) if found else np.zeros((3, 0), int)
        # Examples with the same strongest term share blocks, which keeps
        # the highest weights of a block telling.
        strongest = np.full(len(texts), len(terms))
        by_weight = np.argsort(weight, kind="stable")
        strongest[doc[by_weight]] = term[by_weight]
        self.order = np.argsort(strongest, kind="stable")
        place = np.empty(len(texts), np.int64)
        place[self.order] = np.arange(len(texts))
        self.blocks = max(-(-len(texts) // BLOCK), 1)
        cell = term * self.blocks + place[doc] // BLOCK
        order = np.argsort(cell, kind="stable")
        self.slots, self.weights = place[doc][order] % BLOCK, weight[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(terms) * self.blocks + 1))
        self.highest = np.zeros(len(terms) * self.blocks)
        np.maximum.at(self.highest, cell, weight)
        self.highest = self.highest.reshape(len(terms), self.blocks)

    def _vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for first, n, doc, term, count in term_counts(texts, self.terms):
            weight = (1 + np.log(count)) * self.idf[term]
            norm = np.sqrt(np.bincount(doc, weight**2, minlength=n))
            yield first, doc, term, weight / norm[doc]

    def nearest(self, texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the `k` closest examples of every text and their cosines,
        highest first; cosine 0 where there are fewer."""
        near, cosine = np.zeros((len(texts), k), np.int64), np.zeros((len(texts), k))
        for first, doc, term, weight in self._vectors(texts):
            cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]][: len(doc)])
            chunk = cuts // CHUNK
            for at in np.split(np.arange(len(cuts)), np.flatnonzero(np.diff(chunk)) + 1) if len(cuts) else ():
                part = slice(cuts[at[0]], cuts[at[-1] + 1] if at[-1] + 1 < len(cuts) else len(doc))
                rows = first + doc[cuts[at]]
                near[rows], cosine[rows] = self._search(cuts[at] - cuts[at[0]], term[part], weight[part], k)
        return near, cosine

    def _search(self, cuts: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        most = np.add.reduceat(weight[:, None] * self.highest[term], cuts)
        owner = np.repeat(np.arange(len(cuts)), np.diff(np.r_[cuts, len(term)]))
        best_first = np.argsort(-most, axis=1, kind="stable")
        near, cosine = np.zeros((len(cuts), k), np.int64), np.zeros((len(cuts), k))
        for r in range(self.blocks):
            block = best_first[:, r]
            # A hair more than needed, as the sums are rounded.
            open_ = most[np.arange(len(cuts)), block] * (1 + 1e-9) > cosine[:, -1]
            if not open_.any():
                break
            mine = np.flatnonzero(open_[owner])
            cell = term[mine] * self.blocks + block[owner[mine]]
            size = self.starts[cell + 1] - self.starts[cell]
            entry = np.repeat(self.starts[cell] - np.cumsum(size) + size, size) + np.arange(size.sum())
            slot = np.repeat(owner[mine], size) * BLOCK + self.slots[entry]
            score = np.bincount(slot, np.repeat(weight[mine], size) * self.weights[entry], len(cuts) * BLOCK)
            both = np.hstack([cosine, score.reshape(-1, BLOCK)])[open_]
            which = np.hstack([near, block[:, None] * BLOCK + np.arange(BLOCK)])[open_]
            top = np.argsort(-both, axis=1, kind="stable")[:, :k]
            near[open_], cosine[open_] = np.take_along_axis(which, top, 1), np.take_along_axis(both, top, 1)
        return self.order[np.minimum(near, len(self.order) - 1)], cosine


def score_toxicity(
    docs: DataFrame,
    examples: Examples,
    text: str = "text",
    score: str = "score",
    evidence: str = "evidence",
    neighbours: int = 16,
) -> DataFrame:
    """`docs` with `score`, the probability that a text has label 1, and
    `evidence`: the key, label and cosine of its three closest examples.

    Each of the `neighbours` closest examples votes with its cosine times the
    labelled rows that it stands for. A vote of the overall share of label 1
    is added, which alone decides on a text with no telling word (so on a null
    or empty one); without labelled rows that share is 0. Document frequencies
    are those of all `docs`. Existing columns named like the new ones are
    replaced, all others are kept.
    """
    kept = docs.drop(score, evidence)
    terms = telling_terms(examples)
    index = BlockMaxIndex(examples.texts, terms, *document_frequencies(docs, text, terms))
    labels, weights, keys = examples.labels, examples.weights, examples.keys
    share = float((weights * labels).sum() / weights.sum()) if len(labels) else 0.0
    prior = 0.1 * float(weights.mean()) if len(labels) else 1.0
    key_type = pa.array(keys).type if keys else pa.int64()
    spark_type = "string" if pa.types.is_string(key_type) else "bigint"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, cosine = index.nearest(batch.column(text), neighbours)
            vote = cosine * weights[near] if keys else cosine
            toxic = (vote * labels[near]).sum(1) if keys else 0.0
            found = (toxic + prior * share) / (vote.sum(1) + prior)
            shown = [
                [{"key": keys[i], "label": int(labels[i]), "cosine": c} for i, c in zip(rows, cosines) if c > 0]
                for rows, cosines in zip(near[:, :3].tolist(), cosine[:, :3].tolist())
            ]
            entry = pa.list_(pa.struct([("key", key_type), ("label", pa.int32()), ("cosine", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.float64()), pa.array(shown, entry)],
                names=[*batch.schema.names, score, evidence],
            )

    added = StructType.fromDDL(f"{score} double, {evidence} array<struct<key: {spark_type}, label: int, cosine: double>>")
    return kept.mapInArrow(judge, StructType([*kept.schema, *added]))
