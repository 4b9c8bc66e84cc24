"""Finding and cutting passages of benchmark texts in training texts.

Every batch of texts gets a full-text index, in which all phrases of the
benchmark are searched at once. Words that no benchmark text has can't be in
a phrase: the index holds only runs of benchmark words long enough for one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.llm.arrays import PUNCTUATION, parts, word_hashes, word_places
from sparkrecipes.llm.fm_index import BARRIER, FIRST, FmIndex

FOUND = (
    "n_words bigint, items array<string>, "
    "passages array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"
)


@dataclass
class Phrases:
    """The distinct phrases of some items, over a sorted vocabulary."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]  # rows of word numbers
    items: dict[int, list[list[str]]]  # the items with each phrase

    @classmethod
    def of(cls, rows: list[tuple[str, str]], width: int) -> Phrases:
        column = pa.array([text for _, text in rows], pa.string())
        hashed: list[np.ndarray] = []
        for _, bounds, data in parts(column):
            starts, ends, word_bounds = word_places(bounds, data, PUNCTUATION)
            hashed += np.split(word_hashes(data, starts, ends), word_bounds[1:-1])
        vocabulary = np.unique(np.concatenate([*hashed, np.zeros(0, np.uint64)]))
        found: dict[tuple[int, ...], set[str]] = {}
        for (item, _), words in zip(rows, hashed):
            numbers = (np.searchsorted(vocabulary, words) + FIRST).tolist()
            size = min(width, len(numbers))
            for k in range(len(numbers) - size + 1 if size else 0):
                found.setdefault(tuple(numbers[k : k + size]), set()).add(item)
        by_length: dict[int, np.ndarray] = {}
        items: dict[int, list[list[str]]] = {}
        for size in sorted({len(p) for p in found}):
            some = [p for p in found if len(p) == size]
            by_length[size] = np.array(some, np.int64)
            items[size] = [sorted(found[p]) for p in some]
        return cls(vocabulary, by_length, items)


def _search(phrases: Phrases, hashes: np.ndarray, word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """First word, length and items of every occurrence of a phrase."""
    none = np.zeros(0, np.int64)
    if not len(hashes) or not phrases.by_length:
        return none, none, []
    number = np.searchsorted(phrases.vocabulary, hashes)
    known = phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] == hashes
    # Runs of known words within a text.
    opens, closes = known.copy(), known.copy()
    opens[1:] &= ~known[:-1]
    closes[:-1] &= ~known[1:]
    edges = word_bounds[(word_bounds > 0) & (word_bounds < len(hashes))]
    opens[edges] |= known[edges]
    closes[edges - 1] |= known[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = end - begin >= min(phrases.by_length)
    begin, size = begin[long], (end - begin)[long]
    if not len(begin):
        return none, none, []
    # The runs one after another, each followed by a barrier.
    place = np.concatenate([[0], np.cumsum(size + 1)])
    word = np.arange(place[-1]) - np.repeat(place[:-1] - begin, size + 1)
    seq = np.full(place[-1], BARRIER, np.int64)
    within = np.ones(place[-1], bool)
    within[place[1:] - 1] = False
    seq[within] = number[word[within]] + FIRST
    index = FmIndex(seq)
    firsts, sizes, items = [none], [none], []
    for length, rows in phrases.by_length.items():
        low, high = index.search(rows)
        n = high - low
        which = np.repeat(np.arange(len(rows)), n)
        suffix = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        firsts.append(word[index.locate(suffix)])
        sizes.append(np.full(len(which), length))
        items += [phrases.items[length][k] for k in which]
    return np.concatenate(firsts), np.concatenate(sizes), items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _find_in(batch: pa.RecordBatch, text: str, found: str, phrases: Phrases) -> pa.RecordBatch:
    """The batch with what this set of phrases adds to the column `found`."""
    column = batch.column(text)
    known = batch.column(found)
    counts = np.zeros(len(column), np.int64)
    items = known.field("items").to_pylist()
    passages = known.field("passages").to_pylist()
    for first, bounds, data in parts(column):
        starts, ends, word_bounds = word_places(bounds, data, PUNCTUATION)
        counts[first : first + len(bounds) - 1] = np.diff(word_bounds)
        at, size, of = _search(phrases, word_hashes(data, starts, ends), word_bounds)
        owner = np.searchsorted(word_bounds, at, "right") - 1
        hits: dict[int, list[int]] = {}
        for k, row in enumerate(owner.tolist()):
            hits.setdefault(row, []).append(k)
        for row, ks in hits.items():
            begin = word_bounds[row]
            spans = [(int(at[k] - begin), int(at[k] + size[k] - begin)) for k in ks]
            spans += [(p["first"], p["last"]) for p in passages[first + row]]
            # Code points before a byte: those that begin before it.
            points = np.concatenate([[0], np.cumsum((data[bounds[row] : bounds[row + 1]] & 0xC0) != 0x80)])
            char = lambda byte: int(points[byte - bounds[row]])
            passages[first + row] = [
                {"first": a, "last": b, "start": char(starts[begin + a]), "end": char(ends[begin + b - 1])}
                for a, b in _merged(spans)
            ]
            items[first + row] = sorted({i for k in ks for i in of[k]} | set(items[first + row]))
    new = pa.StructArray.from_arrays(
        [pa.array(counts), pa.array(items, known.type.field("items").type), pa.array(passages, known.type.field("passages").type)],
        fields=[known.type.field(i) for i in range(3)],
    )
    return batch.set_column(batch.schema.get_field_index(found), batch.schema.field(found), new)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    found: str = "found",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """`docs` with the column `found`: `n_words`, the sorted `items` of which
    the text holds a phrase, and the merged `passages` (words `first` to
    `last` and characters `start` to `end`, both ends exclusive).

    Words are runs of letters and digits, A-Z lower-cased. A phrase is any
    `width` consecutive words of an item; an item of fewer words is one
    phrase, one of none has no phrase. The benchmark is searched for in
    blocks of about `block_bytes` of its text, each small enough to send to
    every executor; null texts hold no words.
    """
    total = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    nothing = F.struct(
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>").alias("passages"),
    )
    out = docs.withColumn(found, nothing)
    for block in range(blocks):
        rows = (
            benchmark.where(F.col(item_text).isNotNull() & (F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block))
            .select(F.coalesce(F.col(item).cast("string"), F.lit("")), item_text)
            .collect()
        )
        phrases = Phrases.of([(r[0], r[1]) for r in rows], width)

        def search(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _find_in(batch, text, found, phrases)

        out = out.mapInArrow(search, out.schema)
    return out


def without_passages(text: Column, passages: Column) -> Column:
    """The text with its passages cut out; a line break takes their place,
    so that no new phrase forms across the cut."""
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(passages, lambda p: p["end"]))
    ends = F.concat(F.transform(passages, lambda p: p["start"]), F.array(F.length(text).cast("bigint")))
    kept = F.transform(
        begins, lambda at, i: F.substring(text, (at + 1).cast("int"), (F.get(ends, i) - at).cast("int"))
    )
    return F.when(F.size(passages) > 0, F.array_join(kept, "\n")).otherwise(text)
