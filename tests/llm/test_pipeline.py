"""The stages that prepare documents for training, one after another."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_part_of_a_shard_keeps_the_mix(spark, work, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STRETCH_ROWS", 400)
    # Sources weigh the square root of their rows: 3 to 1 while both last.
    source = F.when(F.col("id") % 10 == 0, "small").otherwise("large")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), source.alias("source"))
    corpus_pipeline.mixed(spark, docs, "").write.parquet(work)
    got = corpus_pipeline.sharded(spark, spark.read.parquet(work), "").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(20_000))
    # Both sources last for the first 8,000 documents, 200 in each shard.
    parts = Counter((r["shard"] % 4, r["slot"] // 50, r["source"]) for r in got if r["slot"] < 150)
    for shard in range(4):
        for part in range(3):
            both = parts[shard, part, "small"] + parts[shard, part, "large"]
            assert abs(parts[shard, part, "small"] / both - 0.25) < 0.08
    assert not [r for r in got if r["slot"] > 300 and r["source"] == "small"]


def test_documents_without_a_stored_order_are_sharded_too(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None), (1, "a")], "doc_id bigint, text string")
    assert corpus_pipeline.sharded(spark, docs, "").count() == 3


def test_clean_documents_pass_all_stages_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    given = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    got = corpus_pipeline.run(spark, folder).collect()
    assert len({r["doc_id"] for r in got}) == len(got) and {r["doc_id"] for r in got} <= given
    assert len(got) > 0.7 * len(given)
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
