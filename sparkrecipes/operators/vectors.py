"""Cosine similarity over tables of dense vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from sparkrecipes.functions.vectors import cosine_from_parts, dot, squared_norm, usable_vector
from sparkrecipes.operators.joins import MAX_KEY_ROWS_PER_TASK, spread_join


def usable_vectors(df: DataFrame, key: str, vec: str, length: int) -> DataFrame:
    """(key, vec, norm2): one row per key whose vector is usable -- non-null,
    `length` elements, none NULL or NaN, not all zero.

    Repeated rows collapse by key (a key with several different vectors
    keeps the smallest, so the choice is deterministic). Grouping on the
    string key rather than on (key, vector) avoids hashing double arrays,
    which Spark's hash aggregate handles poorly.
    """
    return (
        df.select(key, vec)
        .where(F.col(key).isNotNull() & usable_vector(vec, length))
        .groupBy(key)
        .agg(F.min(vec).alias(vec))
        .withColumn("norm2", squared_norm(vec, length))
    )


def co_occurring_pairs(
    df: DataFrame, group: str, item: str, left: str = "item_a", right: str = "item_b",
    max_group_rows: int = MAX_KEY_ROWS_PER_TASK,
) -> DataFrame:
    """Distinct pairs (left < right) of different items sharing a group.

    (group, item) is de-duplicated first, so repeats do not square the
    pair count. The pairs of a group are part of the output by definition;
    a group with many items is split over several tasks by `spread_join`,
    and pairs are de-duplicated across groups with a partial aggregate.
    """
    gi = df.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(group, item).distinct()
    a = gi.select(F.col(group), F.col(item).alias(left))
    b = gi.select(F.col(group), F.col(item).alias(right))
    return (
        spread_join(a, b, group, max_group_rows)
        .where(F.col(left) < F.col(right))
        .select(left, right)
        .distinct()
    )


def score_pairs(
    pairs: DataFrame, vectors: DataFrame, key: str, vec: str, left: str, right: str, name: str = "cosine",
    length: int | None = None,
) -> DataFrame:
    """Cosine of each (left, right) pair whose two keys both have a vector
    in `vectors` (as made by `usable_vectors`); other pairs drop out. Give
    the fixed vector `length` to compile the dot product."""
    va = vectors.select(F.col(key).alias(left), F.col(vec).alias("_va"), F.col("norm2").alias("_na"))
    vb = vectors.select(F.col(key).alias(right), F.col(vec).alias("_vb"), F.col("norm2").alias("_nb"))
    return (
        pairs.join(va, left)
        .join(vb, right)
        .select(left, right, cosine_from_parts(dot("_va", "_vb", length), F.col("_na"), F.col("_nb")).alias(name))
    )


class _Matrix:
    """Vectors as columns for exact sums, and scaled to length 1 for a fast product."""

    def __init__(self, column: pa.Array) -> None:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        # Scaling by a power of two is exact and keeps squares within range.
        _, exponent = np.frexp(np.abs(rows).max(axis=1))
        self.columns = np.ascontiguousarray(np.ldexp(rows, -exponent[:, None]).T)
        self.squares = sum(c * c for c in self.columns)
        self.unit = np.ascontiguousarray((self.columns / np.sqrt(self.squares)).T, np.float32)


def _cosines(a: _Matrix, i: np.ndarray, b: _Matrix, j: np.ndarray) -> np.ndarray:
    """Cosine of each pair, summed in the order of the elements, so that equal
    vectors score exactly alike wherever they stand."""
    total = a.columns[0][i] * b.columns[0][j]
    for x, y in zip(a.columns[1:], b.columns[1:]):
        total += x[i] * y[j]
    return np.clip(total / np.sqrt(a.squares[i] * b.squares[j]), -1, 1)


class _Best:
    """The k best neighbours so far of a block of rows. Others come in
    ascending order of their keys, so that of equal ones the first stays."""

    def __init__(self, keys: pa.Array, vecs: pa.Array, k: int) -> None:
        self.keys, self.rows, self.k = np.array(keys.to_pylist(), object), _Matrix(vecs), k
        self.score = np.full((len(keys), k), -np.inf)
        self.found = np.full((len(keys), k), None, object)

    def _close(self, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that may be among the best: single precision finds them, with
        room for its rounding."""
        room = (len(others) + 4) * 2.0**-22
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at in range(0, len(self.keys), 128):  # what is scored at once fits the processor's cache
            score = self.rows.unit[at : at + 128] @ others
            least = self.score[at : at + 128, -1] - room
            hit = np.flatnonzero(score.max(axis=1) >= least)
            if len(hit):
                score, least = score[hit], least[hit]
                # One more than k, as a row may meet itself.
                if score.shape[1] > self.k + 1 and np.isneginf(least).any():
                    least = np.maximum(least, np.partition(score, -self.k - 1)[:, -self.k - 1] - 2 * room)
                i, j = np.nonzero(score >= least[:, None])
                pairs.append((hit[i] + at, j))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        return i, j

    def add(self, keys: pa.Array, vecs: pa.Array) -> None:
        names, others = np.array(keys.to_pylist(), object), _Matrix(vecs)
        for at in range(0, len(names), 2048):
            i, j = self._close(np.ascontiguousarray(others.unit[at : at + 2048].T))
            j += at
            other = self.keys[i] != names[j]
            i, j = i[other], j[other]
            value = _cosines(self.rows, i, others, j)
            better = value > self.score[i, -1]
            i, j, value = i[better], j[better], value[better]
            changed = np.unique(i)
            row = np.concatenate([np.repeat(changed, self.k), i])
            score = np.concatenate([self.score[changed].ravel(), value])
            name = np.concatenate([self.found[changed].ravel(), names[j]])
            order = np.lexsort((-score, row))  # stable: earlier ones first
            row = row[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            kept = place < self.k
            self.score[row[kept], place[kept]] = score[order][kept]
            self.found[row[kept], place[kept]] = name[order][kept]

    def result(self, schema: pa.Schema) -> pa.RecordBatch:
        i, place = np.nonzero(self.score > -np.inf)
        columns = [self.keys[i], place + 1, self.found[i, place], self.score[i, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _best_by_block(k: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For batches of `block, other, key, vec`, in this order: each block's rows
    are held, and its others pass by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
            for batch in batches:
                place = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
                for a, b in zip(cuts, cuts[1:]):
                    if b > a:
                        yield (int(place[a]) // 2, bool(place[a] % 2)), batch.slice(a, b - a)

        for _, block in groupby(runs(), lambda run: run[0][0]):
            best, rows = None, []
            for (_, other), part in block:
                if not other:
                    rows.append(part)
                elif rows:
                    if best is None:
                        held = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
                        best = _Best(held.column(2), held.column(3), k)
                    best.add(part.column(2), part.column(3))
            if best:
                yield best.result(schema)

    return run


def nearest_neighbours(
    vectors: DataFrame,
    key: str,
    vec: str,
    k: int = 10,
    neighbour: str = "neighbour",
    name: str = "cosine",
    others: DataFrame | None = None,
    block_rows: int = 65_536,
) -> DataFrame:
    """The k rows of `others` most similar to each row of `vectors`, by
    cosine: `key, rank, neighbour, cosine`, equal cosines by lowest neighbour.

    Both inputs hold one finite, non-zero vector a key, all equally long.
    Without `others` the rows of `vectors` are compared with each other; a row
    is never its own neighbour.

    The result is exact, so every vector is scored against every other. The
    rows are cut into blocks of at most about `block_rows` rows. A task holds
    one block and its best neighbours so far, while the others pass by in
    batches: memory is bounded by the block, and only results leave the task.
    Of equal vectors only the lowest k + 1 keys can be anyone's neighbours.
    """
    others = vectors if others is None else others
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = slots * max(1, math.ceil(vectors.count() / (block_rows * slots)))
    alike = F.row_number().over(Window.partitionBy(vec).orderBy(key))
    others = others.select(key, vec).withColumn("_alike", alike).where(F.col("_alike") <= k + 1)
    own = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = vectors.select(own.alias("_block"), F.lit(False).alias("_other"), key, vec)
    dealt = rows.union(others.select(every.alias("_block"), F.lit(True).alias("_other"), key, vec))
    schema = StructType([
        StructField(key, vectors.schema[key].dataType),
        StructField("rank", IntegerType()),
        StructField(neighbour, others.schema[key].dataType),
        StructField(name, DoubleType()),
    ])
    return (
        dealt.repartitionById(blocks, "_block")
        .sortWithinPartitions("_block", "_other", key)
        .mapInArrow(_best_by_block(k, to_arrow_schema(schema)), schema)
    )


def closest_query(df: DataFrame, queries: DataFrame, key: str, vec: str, length: int, name: str) -> DataFrame:
    """`key, name, cosine`: for every row of `df` the key of the query vector
    with the highest cosine, equal ones by lowest key. Both inputs hold one
    vector a key; one of another length than `length` stops the job."""

    def checked(rows: DataFrame) -> DataFrame:
        wrong = F.raise_error(F.lit("vectors to be scored differ in length"))
        return rows.select(key, F.when(F.size(vec) == length, F.col(vec)).otherwise(wrong).alias(vec))

    return nearest_neighbours(checked(df), key, vec, 1, name, "cosine", checked(queries)).select(key, name, "cosine")
