"""Prepares a folder of documents for training a language model.

Run `run(spark, folder)`, or the stages of `STAGES` one by one. Each stage
takes (spark, docs, folder) and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.llm import decontamination, language, mixing, near_duplicates, sharding
from sparkrecipes.session import work_folder
from sparkrecipes.sources.tables import read_table

# Documents that are shuffled together. Spread over all shards, they are few
# enough for a task's memory.
STRETCH_ROWS = 50_000


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language, and correct the language
    of the others to the one their text is in."""
    found = language.identify_language(docs, language.language_samples(docs), predicted="_lang", score="_sure")
    kept = found.where(F.col("_lang") != language.UNKNOWN)
    return kept.withColumn("lang", F.col("_lang")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of exact and near copies."""
    return near_duplicates.near_duplicate_classes(docs).where("first").select("record.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that were nothing else."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark"), found="_found")
    left = decontamination.without_passages(F.col("text"), F.col("_found.passages"))
    cut = F.size("_found.passages") > 0
    return (
        found.withColumn("text", left)
        .where(~cut | F.col("text").rlike(r"[\p{L}\p{N}]"))
        .withColumn("n_chars", F.when(cut, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that holds each source to its weight."""
    return mixing.mix(docs).orderBy("turn", "place").select("record.*")


def _stretch(docs: DataFrame) -> Column | None:
    """The number of the consecutive stretch of stored rows that a row is in;
    None if `docs` doesn't come straight from files and so has no order."""

    def number(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("bigint"), F.lit(0))

    # Spark numbers the files of an ordered table, and splits of large ones.
    file = number(r"^part-(\d+)") * (1 << 32) + number(r"-c(\d+)\.") * (1 << 20)
    found = file + F.floor(F.col("_metadata.row_index") / STRETCH_ROWS)
    try:
        docs.select(found)
    except AnalysisException:
        return None
    return found


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as shuffled shards; returns them with their place.

    They are shuffled within stretches of their stored order, so that every
    part of every shard holds the sources in the proportions of the mix.
    """
    shards = sharding.write_shards(docs, work_folder(spark, "shards"), stretch=_stretch(docs))
    return shards.select("record.*", "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
