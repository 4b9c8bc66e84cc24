"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur somewhere in sample text of
a language. The language whose sample needs the fewest phrases, each weighed
by the cost of pointing into that sample, describes the text best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparkrecipes.llm.arrays import parts
from sparkrecipes.llm.automata import pieces, suffix_automaton

UNKNOWN = "und"
PIECE = 512


class _Parser:
    """Counts the phrases of texts over the sample of one language."""

    def __init__(self, sample: bytes):
        self.cost = float(np.log2(len(sample) + 1))
        moves = suffix_automaton(sample)
        used = sorted(set(sample))
        # Code 0 pads, code 1 stands for bytes that the sample lacks.
        self.codes = np.ones(256, np.int32)
        self.codes[used] = np.arange(2, len(used) + 2)
        width = len(used) + 2
        # Where a state can't go on, a phrase ends and the byte starts the
        # next one. An entry holds twice the row moved to, plus 1 if so.
        start = np.zeros(width, np.int64)
        for byte, to in moves[0].items():
            start[self.codes[byte]] = to
        table = np.tile(2 * width * start + 1, (len(moves), 1))
        table[:, 0] = 2 * width * np.arange(len(moves))
        for state, ways in enumerate(moves):
            table[state, self.codes[list(ways)]] = 2 * width * np.array(list(ways.values()), np.int64)
        self.table = table.astype(np.int32).ravel()

    def phrases(self, steps: np.ndarray) -> np.ndarray:
        count = np.ones(steps.shape[1], np.int32)
        row = np.zeros(steps.shape[1], np.int32)
        for codes in self.codes_of(steps):
            move = self.table[row + codes]
            count += move & 1
            row = move >> 1
        return count

    def codes_of(self, steps: np.ndarray) -> np.ndarray:
        return np.where(steps > 0, self.codes[np.maximum(steps - 1, 0)], 0)


# Their tables take tens of megabytes, which a worker keeps between tasks.
@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, bytes], ...]) -> list[_Parser]:
    return [_Parser(sample) for _, sample in samples]


def letters(text: Column) -> Column:
    """The text's letters in lower case, with one blank for all between. Marks
    count with the letters they belong to; without a letter, nothing is left."""
    kept = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(text.rlike(r"\p{L}"), kept).otherwise("")


def language_samples(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 160, chars: int = 300
) -> tuple[tuple[str, bytes], ...]:
    """Sample text per language: from `texts` texts picked by a hash, one
    piece of `chars` letters each, at a place picked by the same hash. Equal
    texts count once, so copies take no other text's place. The texts are
    picked by hash and length alone; only those picked are then read."""
    by_hash = Window.partitionBy("_lang").orderBy("_pick", "_length")
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    hashed = usable.select(
        F.col(lang).alias("_lang"), F.xxhash64(text).alias("_pick"), F.length(text).alias("_length"), F.col(text).alias("_whole")
    )
    names = ["_lang", "_pick", "_length"]
    picked = hashed.select(*names).distinct().withColumn("_n", F.row_number().over(by_hash))
    # No more than `texts` rows a language.
    picked = F.broadcast(picked.where(F.col("_n") <= texts).select(*names))
    place = F.pmod(F.col("_pick"), F.greatest(F.length("_letters") - chars, F.lit(0)) + 1) + 1
    rows = (
        hashed.join(picked, names)
        .withColumn("_letters", letters(F.col("_whole")))
        .select("_lang", F.substring("_letters", place.cast("int"), F.lit(chars)).alias("piece"))
        .distinct()
        .collect()
    )
    found: dict[str, set[str]] = {}
    for name, piece in rows:
        found.setdefault(name, set()).add(piece)
    return tuple((name, " ".join(sorted(found[name])).encode()) for name in sorted(found))


def identify_language(
    docs: DataFrame,
    samples: tuple[tuple[str, bytes], ...],
    text: str = "text",
    predicted: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """`docs` with the predicted language and its probability.

    A text's cost in a language is its number of phrases times the bits of a
    pointer into the sample; the probability follows from the costs, as for
    codes of that length. A null text or one without a letter is `und` with
    probability 0; languages with equal costs go by name. Columns of `docs`
    that have the names of the new ones give way to them.
    """
    names = [name for name, _ in samples]
    others = docs.select([docs[c] for c in docs.columns if c not in (predicted, score)])
    work = "_letters" + "_" * max(map(len, docs.columns))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = _parsers(samples)
        for batch in batches:
            column = batch.column(work)
            best = np.full(len(column), -1)
            sure = np.zeros(len(column))
            for first, bounds, data in parts(column) if parsers else ():
                steps, owner = pieces(bounds, data.astype(np.int16) + 1, PIECE)
                bits = np.stack([np.bincount(owner, p.phrases(steps), len(bounds) - 1) * p.cost for p in parsers], 1)
                some = np.flatnonzero(np.diff(bounds) > 0)
                best[first + some] = bits[some].argmin(1)
                sure[first + some] = 1 / np.exp2(bits[some].min(1, keepdims=True) - bits[some]).sum(1)
            rest = batch.drop_columns([work])
            guess = pa.array([names[b] if b >= 0 else UNKNOWN for b in best.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, guess, pa.array(sure)], names=[*rest.schema.names, predicted, score]
            )

    schema = StructType([*others.schema, StructField(predicted, StringType()), StructField(score, DoubleType())])
    return others.withColumn(work, letters(F.coalesce(others[text], F.lit("")))).mapInArrow(identify, schema)
