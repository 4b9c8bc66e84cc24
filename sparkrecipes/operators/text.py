"""Word counts, inverted indexes and TF-IDF over tables of text lines.

Tokens come from `regexp_extract_all`, exploded into rows and aggregated
with partial aggregation, so no row leaves the JVM and a frequent word is
pre-counted on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecipes.session import checkpoint_root
from sparkrecipes.functions.text import TERM_PATTERN, WORD_CHARS, WORD_PATTERN, split_tokens, tokens


def word_count(
    lines: DataFrame, text: str = "text", pattern: str = WORD_PATTERN, lowercase: bool = False
) -> DataFrame:
    """(word, n): occurrences of each token over all rows; NULL text has none.

    Lower-casing, when asked for, applies to each exploded token, which
    keeps it in generated code (a lambda over the token array would not).
    """
    word = F.explode(tokens(text, pattern))
    return (
        lines.select(word.alias("word"))
        .select(F.lower("word").alias("word") if lowercase else F.col("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def postings(lines: DataFrame, doc: str, text: str = "text", split: bool = True) -> DataFrame:
    """Long form of the index: (word, doc, occurrences), one row per pair.

    With `split=True` tokens follow a JVM `split` on separators (a leading
    empty token survives); otherwise they are the word-pattern runs.
    """
    toks = split_tokens(text, WORD_CHARS) if split else tokens(text, WORD_PATTERN)
    return (
        lines.select(F.col(doc).alias("_d"), F.explode(toks).alias("word"))
        .groupBy("word", "_d")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumnRenamed("_d", doc)
    )


def inverted_index(lines: DataFrame, doc: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """(word, ids): each word with the document id of every occurrence,
    repeats kept, ascending.

    Occurrences are first counted per (word, document), so a word's list is
    gathered from one row per document that holds it and expanded back with
    `array_repeat`; repeated words never travel as separate rows.
    """
    p = postings(lines, doc, text, split=True)
    return p.groupBy("word").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col(doc).alias("d"), F.col("occurrences").alias("c")))),
                lambda x: F.array_repeat(x["d"], x["c"].cast("int")),
            )
        ).alias(ids)
    )


def inverted_index_distinct(lines: DataFrame, doc: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """(word, ids): each word with the sorted distinct ids of documents holding it."""
    p = postings(lines, doc, text, split=False)
    return p.groupBy("word").agg(F.sort_array(F.collect_list(doc)).alias(ids))


def term_counts(docs: DataFrame, doc: str = "doc", text: str = "text", pattern: str = TERM_PATTERN) -> DataFrame:
    """(doc, term, c): lower-cased term occurrences per document."""
    return (
        docs.select(F.col(doc).alias(doc), F.explode(tokens(text, pattern)).alias("term"))
        .select(doc, F.lower("term").alias("term"))
        .groupBy(doc, "term")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def document_frequency(docs: DataFrame, doc: str = "doc", text: str = "text", pattern: str = TERM_PATTERN) -> DataFrame:
    """(term, df): the number of documents holding each term."""
    return term_counts(docs, doc, text, pattern).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def tf_idf(docs: DataFrame, doc: str = "doc", text: str = "text", pattern: str = TERM_PATTERN) -> DataFrame:
    """(term, doc, score) with score = c / |doc| * ln(N / df), unsmoothed.

    N counts every distinct document, including those without tokens. The
    (doc, term, c) table is computed once and stored under
    `spark.checkpoint.dir`, since three branches read it: tokenising the
    text again for each would cost two more passes and shuffles of every
    token. Document lengths and frequencies are aggregates joined back (a
    window by term would send a stop word's every row to one task);
    adaptive execution splits the join partition of a very common term. N
    enters as a scalar subquery.
    """
    checkpoint_root(docs.sparkSession)
    counts = term_counts(docs, doc, text, pattern).checkpoint()
    n_docs = docs.agg(F.count_distinct(doc).alias("n"))
    lengths = counts.groupBy(doc).agg(F.sum("c").alias("_len"))
    dfs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return (
        counts.join(lengths, doc)
        .join(dfs, "term")
        .select(
            "term",
            doc,
            ((F.col("c") / F.col("_len")) * F.log(n_docs.scalar() / F.col("_df"))).alias("score"),
        )
    )
