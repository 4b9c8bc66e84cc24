"""Removing passages that repeat across texts, by windows of three lines.

Every three consecutive lines of a text are hashed. A window that occurred
before, in any text, marks its three lines; the marked lines of overlapping
windows merge, and the text keeps the others. The first occurrence of a
passage stays: the one in the text with the lowest key, at the first line.
Where a text repeats itself, later windows don't mark lines that belong to a
first one, so `a a a a` keeps three of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecipes.llm.common import let


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """`docs` with `text` cleaned, and the columns `removed_lines` (their
    numbers from 0, blank lines included in the count) and `n_lines`.

    Lines are separated by line feeds; blank lines belong to no window and
    stay. Lines compare exactly, apart from white space at their ends. Texts
    of fewer than `width` lines with a word have no window and stay whole,
    as do null texts. Rows equal in key and text are one text. Columns of
    `docs` that have the names of the new ones give way to them.
    """
    numbered = F.transform(F.split(text, "\n"), lambda x, i: F.struct(F.trim(x).alias("x"), i.alias("i")))

    def windows(lines):
        return F.transform(
            F.sequence(F.lit(1), F.size(lines) - (width - 1)),
            lambda k: let(
                F.slice(lines, k, width),
                lambda w: F.struct(F.xxhash64(w["x"]).alias("h"), w["i"].alias("at")),
            ),
        )

    def all_windows(lines):
        return F.when(F.size(lines) >= width, windows(lines))

    found = docs.select(
        F.col(key).alias("_key"),
        F.xxhash64(text).alias("_text"),
        F.explode(let(F.filter(numbered, lambda s: s["x"].rlike(r"\S")), all_windows)).alias("w"),
    ).select("_key", "_text", F.col("w.h").alias("h"), F.col("w.at").alias("at"))
    place = F.struct("_key", "_text", "at")
    first = (
        found.groupBy("h")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .select("h", "first")
    )
    later = found.join(first, "h").where(place != F.col("first"))
    within = F.col("first._key").eqNullSafe(F.col("_key")) & (F.col("first._text") == F.col("_text"))
    lines_of = lambda at: F.flatten(F.collect_set(at))
    marked = later.groupBy("_key", "_text").agg(
        F.array_sort(
            F.array_union(
                lines_of(F.when(~within, F.col("at"))),
                F.array_except(lines_of(F.when(within, F.col("at"))), lines_of(F.when(within, F.col("first.at")))),
            )
        ).alias("removed")
    )

    def keep_others(lines):
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    whole = F.col("record")[text]
    cleaned = F.when(F.size("removed") > 0, let(F.split(whole, "\n"), keep_others)).otherwise(whole)
    record = F.struct(*[docs[c] for c in docs.columns]).alias("record")
    rows = docs.select(record, docs[key].alias("_row_key"), F.xxhash64(docs[text]).alias("_row_text"))
    same = F.col("_row_key").eqNullSafe(F.col("_key")) & (F.col("_row_text") == F.col("_text"))
    return rows.join(marked, same, "left").select(
        *[
            (cleaned if c == text else F.col("record")[c]).alias(c)
            for c in docs.columns
            if c not in ("removed_lines", "n_lines")
        ],
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
        F.coalesce(F.size(F.split(whole, "\n")), F.lit(0)).alias("n_lines"),
    )
