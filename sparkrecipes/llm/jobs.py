"""Ready-made jobs over a folder of tables: `documents (doc_id, text, lang,
source, n_chars)`, `labels (doc_id, quality, toxic)` and `benchmark (item_id,
text)`. Each reads its whole table and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.llm import decontamination, language, lines, mixing, private_data, quality, sharding, suffix_tree_model
from sparkrecipes.llm import toxicity as toxic_texts
from sparkrecipes.llm import near_duplicates as copies
from sparkrecipes.session import work_folder
from sparkrecipes.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    found = quality.apply_quality_rules(_documents(spark, folder), read_table(spark, folder, "labels"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    found = lines.remove_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "removed_lines", "text")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private_data.find_private_data(_documents(spark, folder))
    both = F.concat("base", "added")
    in_order = [F.array_sort(private_data.of_kind(both, k)) for k in (*private_data.KINDS, private_data.SECRET)]
    return found.select(
        "doc_id",
        *[F.size(private_data.of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in private_data.KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat(*in_order)).alias("spans"),
        F.size(in_order[-1]).cast("long").alias("n_secret"),
    )


def shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """All documents written as randomly ordered shards, and where each went."""
    docs = _documents(spark, folder)
    placed = sharding.write_shards(docs, work_folder(spark, "shards"), n_shards=n_shards)
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("record.doc_id"), n_shards + 1).alias("grown_shard"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mixing.mix(_documents(spark, folder)).select(
        "record.doc_id", "record.source", "block", "turn", "place"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("found.passages", F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"])
    return found.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.passages") > 0).alias("contaminated"),
    )


def _part(key: str, parts: int) -> Column:
    """A fixed part of the rows for a key: its CRC-32 modulo `parts`."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _documents(spark, folder).withColumn("held_out", _part("doc_id", 4) == 2)
    samples = language.language_samples(docs.where(~F.col("held_out")))
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), samples)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that every document belongs to."""
    found = copies.near_duplicate_classes(_documents(spark, folder).select("doc_id", "text"))
    return found.select("record.doc_id", F.col("class_key").alias("class_id"), "first")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned from four fifths."""
    docs = _documents(spark, folder).select("doc_id", "text", (_part("doc_id", 5) == 1).alias("held_out"))
    found = suffix_tree_model.score_texts(docs, ~F.col("held_out"))
    return found.select(
        "record.doc_id", "record.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three
    quarters of them, with the examples that speak for it."""
    docs = _documents(spark, folder).select("doc_id", "text", (_part("doc_id", 4) == 2).alias("held_out"))
    known = docs.where(~F.col("held_out"))
    examples = toxic_texts.pick_examples(known, read_table(spark, folder, "labels"), "doc_id", "text", "toxic")
    found = toxic_texts.score_toxicity(docs, examples)
    return found.select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"), "evidence"
    )
