"""Quality rules: statistics of a text and a learned list of rules over them.

The rules are learned from labelled statistics by sequential covering: a
rule is a conjunction of thresholds, grown condition by condition for the
highest information gain on one part of the labelled texts and pruned on the
other; the texts it covers are set aside and the next rule is learned from
the rest. The list is emitted as one ordered Spark `when` expression, so it
applies to any number of texts inside the scan and can be read and reviewed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.llm.common import let, stored

# ASCII white space: the separators of words.
SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Ratios the rules may test, as SQL over the columns of `text_statistics`.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words in windows of `width` words that occur twice or more."""

    def covered(hashes):
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda s: F.array_sort(
                F.transform(
                    F.filter(
                        s,
                        lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        # Every window covers its words up to the start of the next one.
        return let(
            starts,
            lambda p: F.aggregate(
                F.transform(p, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - i, F.lit(width)))),
                F.lit(0),
                lambda a, b: a + b,
            ),
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width))
    )
    return F.when(
        F.size(words) > width,
        let(
            windows,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
        ),
    ).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text, with counts of words, word characters,
    symbols, other marks, capitals, lines, repeated lines and repeated words.
    Null texts count as empty."""
    whole = F.coalesce(docs[text], F.lit(""))

    def of_words(words):
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines):
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    kept = [docs[c] for c in docs.columns if c != text]
    return docs.select(
        *kept,
        let(F.filter(F.split(whole, SPACES), lambda w: w != ""), of_words).alias("_w"),
        let(F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), of_lines).alias("_l"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(whole, F.lit("[!?;:=~^_@{}\\[\\]\\\\/]")).cast("long").alias("n_marks"),
        F.regexp_count(whole, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    ).select("*", "_w.*", "_l.*").drop("_w", "_l")


@dataclass(frozen=True)
class Condition:
    """`feature >= threshold`, or `<` if not `above`."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


def _covers(rule: list[Condition]) -> Column:
    test = F.lit(True)
    for c in rule:
        test = test & c.column()
    return test


def _gain(bad: float, good: float, bad0: float, good0: float) -> float:
    if bad == 0:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad0 / (bad0 + good0)))


def _counts(cells: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, float], tuple[float, float]]:
    """Bad and good texts of the growing part by feature and binned value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("v")) for f in cuts]))
    rows = cells.select(pairs.alias("x"), "bad", "good").groupBy("x.f", "x.v").agg(F.sum("bad"), F.sum("good"))
    return {(r[0], r[1]): (r[2], r[3]) for r in rows.collect()}


def learn_rules(
    labelled: DataFrame,
    bad: str = "bad",
    key: str = "doc_id",
    max_rules: int = 8,
    max_conditions: int = 3,
    cuts_per_feature: int = 16,
    min_precision: float = 0.9,
    min_covered: int = 5,
) -> list[list[Condition]]:
    """Rules that recognise the rows of `labelled` whose column `bad` is true.

    `labelled` has the columns of `FEATURES`. Values are first binned at
    quantiles and rows with equal bins added up, so each step reads a small
    table and brings the driver one row per feature and bin. A rule joins the
    list only if it covers `min_covered` texts of the pruning part and is
    right for `min_precision` of them; the first that isn't ends the list.
    """
    names = list(FEATURES)
    steps = [i / cuts_per_feature for i in range(1, cuts_per_feature)]
    found = labelled.agg(*[F.percentile_approx(f, steps, 1000).alias(f) for f in names]).first()
    cuts = {f: sorted(set(found[f] or [])) for f in names}
    cuts = {f: c for f, c in cuts.items() if c}
    if not cuts:
        return []
    # A bin is named by its lower cut; values below the first cut by -inf.
    binned = []
    for f, c in cuts.items():
        value = F.lit(float("-inf"))
        for cut in c:
            value = F.when(F.col(f) >= cut, F.lit(cut)).otherwise(value)
        binned.append(value.alias(f))
    growing = F.pmod(F.xxhash64(key, F.lit(5)), F.lit(3)) != 0
    n = {"bad": F.col("_bad") & F.col("_g"), "good": ~F.col("_bad") & F.col("_g")}
    n |= {"bad_p": F.col("_bad") & ~F.col("_g"), "good_p": ~F.col("_bad") & ~F.col("_g")}
    cells = stored(
        labelled.select(*binned, F.col(bad).alias("_bad"), growing.alias("_g"))
        .groupBy(*cuts)
        .agg(*[F.count_if(test).alias(name) for name, test in n.items()]),
        "quality",
    )
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            counts = _counts(cells.where(_covers(rule)), cuts)
            some = next(iter(cuts))
            bad0 = sum(b for (f, _), (b, _g) in counts.items() if f == some)
            good0 = sum(g for (f, _), (_b, g) in counts.items() if f == some)
            if not bad0 or (rule and not good0):
                break
            options = []
            for f, c in cuts.items():
                for cut in c:
                    b = sum(x for (g, v), (x, _) in counts.items() if g == f and v >= cut)
                    o = sum(x for (g, v), (_, x) in counts.items() if g == f and v >= cut)
                    options.append((_gain(b, o, bad0, good0), f, True, cut))
                    options.append((_gain(bad0 - b, good0 - o, bad0, good0), f, False, cut))
            gain, f, above, cut = max(options)
            if gain <= 0:
                break
            rule.append(Condition(f, above, cut))
        if not rule:
            break
        # Keep the shortest prefix of the rule that does best on the other part.
        tests = [c for i in range(1, len(rule) + 1) for c in (
            F.sum(F.when(_covers(rule[:i]), F.col("bad_p"))), F.sum(F.when(_covers(rule[:i]), F.col("good_p")))
        )]
        held = [x or 0 for x in cells.agg(*tests).first()]
        worth = [((b - g) / (b + g) if b + g else -1.0, -i) for i, (b, g) in enumerate(zip(held[::2], held[1::2]))]
        best = -max(worth)[1]
        b, g = held[2 * best], held[2 * best + 1]
        if b + g < min_covered or b < min_precision * (b + g):
            break
        rules.append(rule[: best + 1])
        cells = cells.where(~_covers(rules[-1]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for texts that no rule of the ordered list recognises as bad."""
    keeps = F.lit(True)
    for rule in reversed(rules):
        keeps = F.when(_covers(rule), F.lit(False)).otherwise(keeps)
    return keeps


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
) -> DataFrame:
    """Judge every row of `docs` by fixed limits and the learned rules.

    `labels` marks some keys as good (1) or bad (0); a key marked both ways
    counts as good, a null mark as none. Returns the key, the statistics,
    `base_failed` (fewer than 20 words, or over 30% of them in repeated
    windows) and `kept`. With no labels, the fixed limits alone decide.
    """
    stats = stored(text_statistics(docs.select(key, text), text), "quality")
    marks = labels.groupBy(key).agg(F.max(quality).alias("_mark")).where(F.col("_mark").isNotNull())
    featured = stats.select(key, *[F.expr(c).alias(f) for f, c in FEATURES.items()])
    learned = learn_rules(featured.join(marks, key).withColumn("bad", F.col("_mark") == 0), key=key)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        stats.select("*", *[F.expr(c).alias(f) for f, c in FEATURES.items()])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & verdict(learned))
        .drop(*FEATURES)
    )
