"""Finding personal data: fixed formats, and identifiers found by context.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
formats are found by pattern. They are also the seeds of a bootstrapped
search: the words around the seeds become lexical patterns, patterns and the
strings they surround form a graph, and scores pass back and forth along it.
A pattern scores high when the strings it surrounds are known identifiers of
one kind; a string scores high when good patterns surround it. Patterns that
stay reliable name further identifiers, in formats no fixed pattern knows.

Secrets (access tokens, keys, passwords) have no fixed format. Long random
strings are their seeds, but count only where a reliable pattern names them: a
checksum in running text is no secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecipes.llm.common import let, stored

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# Formats. Possessive quantifiers and the look-behinds change no match: they
# keep the search linear in long runs of matching characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a format to be searched at all.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# Strings that may be identifiers: runs without white space that hold a digit
# or an at sign, and what such a string needs to be taken for one of a kind.
CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
SHAPES = {
    "email": r"[^@]@[^@]",
    "ip": r"[0-9a-fA-F]+[.:][0-9a-fA-F]+[.:]",
    "card": r"(?:[0-9][^0-9]?){12}",
    "phone": r"(?:[0-9][^0-9]?){7}",
}
SHAPES[SECRET] = r"(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{8,}"
# Twenty letters and digits or more that change places at least four times.
RANDOM = r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{20})[A-Za-z]*+(?:[0-9]++[A-Za-z]++){4}"
MATCH = "struct<start:int,end:int,value:string>"
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches as structs `start, end, value`, in code points."""

    def placed(found, gaps):
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCH}>").alias("out"))

        def step(state, x):
            return let(
                state["at"] + F.length(x["gap"]),
                lambda at: F.struct(
                    (at + F.length(x["value"])).alias("at"),
                    F.concat(
                        state["out"],
                        F.array(F.struct(at.alias("start"), (at + F.length(x["value"])).alias("end"), x["value"].alias("value"))),
                    ).alias("out"),
                ),
            )

        pairs = F.transform(found, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("gap")))
        return F.aggregate(pairs, start, step, lambda s: s["out"])

    search = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(found, gaps))),
    )
    none = F.array().cast(f"array<{MATCH}>")
    return F.coalesce(F.when(text.rlike(hint), search), none)


def _span(kind: Column, match: Column) -> Column:
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end"), match["value"].alias("value")
    )


def find_formats(text: Column) -> Column:
    """Valid matches of every kind, as structs `kind, start, end, value`
    ordered by kind as in `KINDS`, then by start."""

    def valid(kind):
        return F.transform(
            F.filter(_matches(text, PATTERNS[kind], HINTS[kind]), lambda m: _valid(kind, m["value"])),
            lambda m: _span(F.lit(kind), m),
        )

    return F.concat(*[valid(kind) for kind in KINDS])


def of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def _contexts(text: Column, start: Column, end: Column) -> Column:
    """Lexical patterns around a place: two words before it, and one on
    either side, lower-cased."""
    before = F.lower(F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40))))
    after = F.lower(F.substring(text, end + 1, F.lit(40)))
    left = F.regexp_extract(before, r"(\S+)\s+(\S+)\s*$", 0)
    near = F.regexp_extract(before, r"(\S+)\s*$", 1)
    right = F.regexp_extract(after, r"^\s*(\S+)", 1)
    return F.filter(
        F.array(
            F.when(left != "", F.concat(F.regexp_replace(left, r"\s+", " "), F.lit(" _"))),
            F.when((near != "") & (right != ""), F.concat(near, F.lit(" _ "), right)),
        ),
        lambda p: p.isNotNull(),
    )


def _mentions(text: Column, base: Column) -> Column:
    """The format matches and the further candidates, with their contexts."""
    others = F.filter(
        _matches(text, CANDIDATE, r"[0-9@]"),
        lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    unknown = F.transform(others, lambda m: _span(F.when(m["value"].rlike(RANDOM), SECRET), m))
    return F.transform(
        F.concat(base, unknown),
        lambda m: F.struct(m["kind"], m["start"], m["end"], m["value"], _contexts(text, m["start"], m["end"]).alias("contexts")),
    )


def score_patterns(mentions: DataFrame, rounds: int = 3, min_support: int = 3) -> DataFrame:
    """`pattern, kind, score` from `mentions (kind, value, contexts)`.

    A pattern's score for a kind is the mean score of the distinct strings it
    surrounds, with one wrong string added, so that rare patterns stay low;
    patterns around fewer than `min_support` known strings of the kind are
    left out. A string of unknown kind scores as its best pattern does.
    """
    edges = stored(
        mentions.select(F.explode("contexts").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(F.max("kind").alias("kind")),
        "private-data",
    )
    seeds = edges.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("known"))
    seeds = seeds.where(F.col("known") >= min_support)
    sizes = edges.join(seeds.select("pattern").distinct(), "pattern").groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    base = stored(seeds.join(sizes, "pattern"), "private-data")
    scores = base.select("pattern", "kind", (F.col("known") / (F.col("n") + 1)).alias("score"))
    unknown = edges.where("kind IS NULL").select("pattern", "value")
    for _ in range(rounds - 1):
        strings = unknown.join(scores, "pattern").groupBy("value", "kind").agg(F.max("score").alias("s"))
        passed = unknown.join(strings, "value").groupBy("pattern", "kind").agg(F.sum("s").alias("more"))
        scores = stored(
            base.join(passed, ["pattern", "kind"], "left").select(
                "pattern",
                "kind",
                ((F.col("known") + F.coalesce("more", F.lit(0.0))) / (F.col("n") + 1)).alias("score"),
            ),
            "private-data",
        )
    return scores


def find_private_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_score: float = 0.8, min_support: int = 3
) -> DataFrame:
    """Personal data in every row of `docs`.

    Returns the key, `base` (matches of the fixed formats) and `added`
    (identifiers named by their context), both arrays of structs `kind,
    start, end, value` in code points, the end exclusive. A string is added
    under the kind whose pattern scores highest, from `min_score` up, and
    only if it has the kind's rough shape. `added` may hold secrets, without
    the quotes or signs around them. Null texts hold nothing.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    no_spans = F.array().cast(f"array<{SPAN}>")
    found = stored(
        docs.select(
            docs[key].alias("_key"),
            F.monotonically_increasing_id().alias("row"),
            let(
                F.when(whole.rlike("[0-9@]"), find_formats(whole)).otherwise(no_spans),
                lambda base: F.struct(base.alias("base"), F.when(whole.rlike("[0-9@]"), _mentions(whole, base)).alias("all")),
            ).alias("found"),
        ).select("_key", "row", "found.*"),
        "private-data",
    )
    mentions = found.select("row", F.explode("all").alias("m")).select("row", "m.*")
    patterns = score_patterns(mentions, min_support=min_support).where(F.col("score") >= min_score)
    fits = F.lit(False)
    for kind, shape in SHAPES.items():
        fits = fits | ((F.col("named.kind") == kind) & F.col("value").rlike(shape))
    # A secret is only the part of its string that has the shape of one.
    core = F.when(F.col("named.kind") == SECRET, F.regexp_extract("value", SHAPES[SECRET], 0)).otherwise(F.col("value"))
    start = F.col("start") + F.instr("value", F.col("core")) - 1
    span = F.struct("named.kind", start.alias("start"), (start + F.length("core")).alias("end"), F.col("core").alias("value"))
    added = (
        mentions.where(F.col("kind").isNull() | (F.col("kind") == SECRET))
        .select("row", "start", "end", "value", F.explode("contexts").alias("pattern"))
        .join(patterns.withColumnRenamed("kind", "as"), "pattern")
        .groupBy("row", "start", "end", "value")
        .agg(F.max(F.struct("score", F.col("as").alias("kind"))).alias("named"))
        .where(fits)
        .withColumn("core", core)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(span)).alias("added"))
    )
    return found.join(added, "row", "left").select(
        F.col("_key").alias(key), "base", F.coalesce("added", no_spans).alias("added")
    )
