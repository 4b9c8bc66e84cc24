"""Jobs over `doc_lines (doc_id, doc, line, text)`: word counts, inverted
indexes and TF-IDF. Every line counts, repeated lines included."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.operators import ranking
from sparkrecipes.operators import text as T
from sparkrecipes.sources.tables import read_table
from sparkrecipes.sources.text import format_counts, read_lines, write_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every case-sensitive word ([A-Za-z'] runs)."""
    return T.word_count(_lines(spark, folder), "text")


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM doc_lines)
GROUP BY word
"""


def word_count_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word, lower-cased after extraction."""
    return T.word_count(_lines(spark, folder), "text", lowercase=True)


WORD_COUNT_LOWER_SQL = """
SELECT lower(word) AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM doc_lines)
GROUP BY lower(word)
"""


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ranked; ties by word."""
    counts = T.word_count(_lines(spark, folder), "text")
    return ranking.top_k(counts, "n", k, ties=["word"]).select(F.col("rank").cast("int"), "word", "n")


TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM c QUALIFY rank <= 100
"""


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each word with the doc_id of every occurrence, ascending."""
    return T.inverted_index(_lines(spark, folder), "doc_id", "text")


# Tokens of the occurrence index: the pieces of a split at every run of
# characters other than letters and apostrophes, with trailing empty
# pieces dropped, a leading empty piece kept, and one empty token for an
# empty text.
_SPLIT_WORDS_SQL = """
SELECT doc_id, unnest(
  CASE WHEN text = '' THEN ['']
       WHEN NOT regexp_matches(text, '[A-Za-z'']') THEN []::VARCHAR[]
       ELSE string_split_regex(regexp_replace(text, '[^A-Za-z'']+$', ''), '[^A-Za-z'']+')
  END) AS word
FROM doc_lines WHERE text IS NOT NULL
"""

INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(doc_id)) AS ids FROM ({_SPLIT_WORDS_SQL}) GROUP BY word
"""


def inverted_index_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The occurrence index in long form: one row per (word, doc_id) with the
    number of occurrences. Every row stays small however common a word is,
    so this form suits very large collections."""
    return T.postings(_lines(spark, folder), "doc_id", "text", split=True)


INVERTED_INDEX_POSTINGS_SQL = f"""
SELECT word, doc_id, count(*)::BIGINT AS occurrences FROM ({_SPLIT_WORDS_SQL}) GROUP BY word, doc_id
"""


def inverted_index_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each word with the sorted distinct doc_ids holding it."""
    return T.inverted_index_distinct(_lines(spark, folder), "doc_id", "text")


INVERTED_INDEX_DISTINCT_SQL = """
SELECT word, list_sort(list(DISTINCT doc_id)) AS ids
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM doc_lines)
GROUP BY word
"""


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of every term in every document (documents by `doc`)."""
    return T.tf_idf(_lines(spark, folder), "doc", "text")


TF_IDF_SQL = """
WITH t AS (SELECT doc, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS term FROM doc_lines),
c AS (SELECT doc, term, count(*) AS c FROM t GROUP BY 1, 2),
l AS (SELECT doc, sum(c) AS len FROM c GROUP BY doc),
f AS (SELECT term, count(*) AS df FROM c GROUP BY term),
n AS (SELECT count(DISTINCT doc) AS n FROM doc_lines)
SELECT c.term, c.doc, (c.c::DOUBLE / l.len) * ln(n.n::DOUBLE / f.df) AS score
FROM c JOIN l USING (doc) JOIN f USING (term), n
"""


def tf_idf_top_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each document's k highest-scoring terms, ranked; ties by term."""
    scores = T.tf_idf(_lines(spark, folder), "doc", "text")
    return ranking.top_k_per_key(scores, "doc", "score", k, ties=["term"]).select(
        "doc", F.col("rank").cast("int"), "term", "score"
    )


TF_IDF_TOP_TERMS_SQL = f"""
WITH s AS ({TF_IDF_SQL})
SELECT doc, rank, term, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY doc ORDER BY score DESC, term))::INTEGER AS rank FROM s
) WHERE rank <= 10
"""


def search_documents(
    spark: SparkSession, folder: str, queries: Sequence[str] = ("Verin quida", "berzan, ASHRIN", "kalo"), k: int = 10
) -> DataFrame:
    """The k documents that match each free-text query best, by the summed
    TF-IDF of the query's distinct terms; ties by document."""
    wanted = sorted({(q, t.lower()) for q in queries for t in re.findall(T.TERM_PATTERN, q)})
    terms = spark.createDataFrame(wanted, "query string, term string")
    # The list of terms reaches the stored term counts, so only they are joined.
    scores = T.tf_idf(_lines(spark, folder), "doc", "text").where(F.col("term").isin([t for _, t in wanted]))
    found = scores.join(terms, "term").groupBy("query", "doc").agg(F.sum("score").alias("score")).where("score > 0")
    return ranking.top_k_per_key(found, "query", "score", k, ties=["doc"]).select("query", "rank", "doc", "score")


SEARCH_DOCUMENTS_SQL = f"""
WITH q AS (SELECT unnest(['Verin quida', 'berzan, ASHRIN', 'kalo']) AS query),
t AS (SELECT DISTINCT query, lower(unnest(regexp_extract_all(query, '[A-Za-z0-9_]+'))) AS term FROM q),
s AS (SELECT query, doc, sum(score) AS score FROM ({TF_IDF_SQL}) JOIN t USING (term) GROUP BY ALL HAVING sum(score) > 0)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY score DESC, doc))::INTEGER AS rank, doc, score
FROM s QUALIFY rank <= 10
"""


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents holding each lower-cased term."""
    return T.document_frequency(_lines(spark, folder), "doc", "text")


DOCUMENT_FREQUENCY_SQL = """
SELECT term, count(DISTINCT doc)::BIGINT AS df
FROM (SELECT doc, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS term FROM doc_lines)
GROUP BY term
"""


def word_count_to_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Whole job: read the lines of every text file under `input_path`, count
    words and write one 'word: count' line per word under `output_path`."""
    counts = T.word_count(read_lines(spark, input_path), "value")
    write_lines(format_counts(counts, "word", "n"), output_path)


def word_count_report(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write the word counts of `doc_lines` as 'word: count' text lines under
    `output_path` (a fresh folder under the checkpoint folder by default) and
    return the lines as written."""
    from sparkrecipes.session import work_folder

    path = output_path or work_folder(spark, "word_count_report")
    write_lines(format_counts(T.word_count(_lines(spark, folder), "text"), "word", "n"), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


WORD_COUNT_REPORT_SQL = """
SELECT word || ': ' || count(*)::VARCHAR AS line
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM doc_lines)
GROUP BY word
"""
