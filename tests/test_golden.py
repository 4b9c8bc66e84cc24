"""Small hand-made inputs with results worked out by hand."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkrecipes.functions.text import tokens
from sparkrecipes.operators import aggregates, events, features, graph, joins, ranking, sets, sketches
from sparkrecipes.operators import text as T
from sparkrecipes.sources.text import format_counts, read_lines, write_lines
from tests.helpers import norm, rows

RATINGS = [("u1", "a", 5.0), ("u1", "b", 3.0), ("u1", "c", 5.0), ("u2", "a", 1.0), ("u2", "b", 4.0), ("Smith", "a", 2.0)]


@pytest.fixture
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user string, item string, score double")


def test_counts(ratings):
    assert rows(aggregates.count_rows(ratings)) == [(6,)]
    assert rows(aggregates.count_where(ratings, F.col("user") == "Smith")) == [(1,)]
    assert rows(aggregates.count_distinct(ratings, "item")) == [(3,)]
    assert rows(aggregates.total_and_distinct(ratings, "item")) == [(6, 3)]
    assert rows(aggregates.value_counts(ratings, "item")) == [("a", 3), ("b", 2), ("c", 1)]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "user string, item string, score double")
    assert rows(aggregates.count_rows(empty)) == [(0,)]
    assert rows(aggregates.column_stats(empty, "score")) == [(None, None, None, 0, None, None)]
    assert rows(ranking.top_k(empty, "score", 5)) == []


def test_sums_means_stats(ratings):
    assert rows(aggregates.sum_by_key(ratings, "item", "score")) == [("a", 8.0), ("b", 7.0), ("c", 5.0)]
    assert rows(aggregates.mean_by_key(ratings, "user", "score")) == [("Smith", 2.0), ("u1", 4.333333), ("u2", 2.5)]
    assert rows(aggregates.column_stats(ratings, "score")) == [(5.0, 1.0, 20.0, 6, 3.333333, 1.490712)]


def test_unusable_scores_are_ignored(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", None), ("x", float("nan")), ("y", None)], "item string, score double")
    assert rows(aggregates.sum_by_key(df, "item", "score")) == [("x", 1.0), ("y", None)]
    assert rows(aggregates.column_stats(df, "score")) == [(1.0, 1.0, 1.0, 1, 1.0, 0.0)]


def test_extreme_rows_and_top_k(ratings):
    assert rows(ranking.extreme_row_by_key(ratings, "user", "score", ["item"], highest=True)) == [
        ("Smith", "a", 2.0), ("u1", "a", 5.0), ("u2", "b", 4.0)]
    assert rows(ranking.extreme_row_by_key(ratings, "user", "score", ["item"], highest=False)) == [
        ("Smith", "a", 2.0), ("u1", "b", 3.0), ("u2", "a", 1.0)]
    top2 = ranking.top_k_per_key(ratings, "user", "score", 2, ["item"]).select("user", "item", "score")
    assert rows(top2) == sorted(r for r in map(tuple, RATINGS) if r != ("u1", "b", 3.0))
    sums = aggregates.sum_by_key(ratings, "item", "score")
    assert rows(ranking.top_k(sums, "total", 2, ["item"]).select("rank", "item")) == [(1, "a"), (2, "b")]


def test_median_bounds_contain_median(ratings):
    lower, upper = ratings.transform(lambda d: sketches.median_bounds(d, "score")).first()
    assert lower <= 3.5 <= upper
    assert rows(sketches.exact_median(ratings, "score")) == [(3.5,)]


def test_exact_median_narrowing_path(spark):
    df = spark.range(0, 20001).select((F.col("id") * 7 % 20001).alias("v"))
    assert rows(sketches.exact_median(df, "v", accuracy=100, max_candidates=500)) == [(10000.0,)]
    even = spark.range(0, 1000).select(F.col("id").alias("v"))
    assert rows(sketches.exact_median(even, "v", accuracy=100, max_candidates=50)) == [(499.5,)]


@pytest.fixture
def listens(spark):
    ev = spark.createDataFrame(
        [("u1", "t1"), ("u1", "t1"), ("u2", "t1"), ("u3", "t1"), ("u3", "t2")], "user string, track string")
    meta = spark.createDataFrame([("u1", 20), ("u2", 50)], "user string, age int")
    return ev, meta


def test_join_and_lookup_means(listens):
    ev, meta = listens
    assert rows(joins.join_mean(ev, meta, "user", "track", "age")) == [("t1", 30.0)]
    assert rows(joins.lookup_mean(ev, meta, "user", "track", "age")) == [("t1", 22.5), ("t2", 0.0)]
    assert rows(joins.unmatched_keys(ev, meta, "user")) == [("u3", 2)]


def test_broadcast_join_mean_checks_the_size_first(spark, listens):
    ev, meta = listens
    small = joins.join_mean(ev, meta, "user", "track", "age", strategy="broadcast")
    over = joins.join_mean(ev, meta, "user", "track", "age", strategy="broadcast", max_broadcast_rows=1)
    assert rows(small) == rows(over) == [("t1", 30.0)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
        plan = joins.join_mean(
            ev, meta, "user", "track", "age", strategy="broadcast", max_broadcast_rows=1
        )._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    with pytest.raises(ValueError):
        joins.join_mean(ev, meta, "user", "track", "age", strategy="nested")


def test_join_mean_counts_repeated_metadata_rows(spark):
    ev = spark.createDataFrame([("u1", "t1"), ("u2", "t1")], "user string, track string")
    meta = spark.createDataFrame([("u1", 20), ("u1", 40), ("u2", None)], "user string, age int")
    # pairs: (u1,20), (u1,40), (u2,NULL) -> mean over non-null ages
    assert rows(joins.join_mean(ev, meta, "user", "track", "age")) == [("t1", 30.0)]
    assert rows(joins.lookup_mean(ev, meta, "user", "track", "age")) == [("t1", 20.0)]


def _log(spark, rows_):
    return spark.createDataFrame(rows_, "user string, track string, timestamp bigint")


@pytest.mark.parametrize(
    "plays, saves, expected",
    [
        ([("u", "t1", 0)], [("u", "t1", 3_600_000)], [("u", "t1", 0, 3_600_000)]),
        ([("u", "t1", 0)], [("u", "t1", 3_600_001)], []),
        ([("u", "t1", 0), ("u", "t2", 1)], [("u", "t1", 2)], []),
        ([("u", "t1", 5)], [("u", "t1", 5)], [("u", "t1", 5, 5)]),
        ([("u", "t1", 0)], [], []),
        # across a day boundary the successor comes from the next slice
        ([("u", "t1", 86_399_000)], [("u", "t1", 86_401_000)], [("u", "t1", 86_399_000, 86_401_000)]),
        ([("u", "t1", 86_399_000), ("u", "t2", 86_400_500)], [("u", "t1", 86_401_000)], []),
    ],
)
def test_followed_by(spark, plays, saves, expected):
    for slice_ms in (None, 1, 1_000, 3_600_000, 86_400_000):
        kw = {} if slice_ms is None else {"slice_ms": slice_ms}
        out = events.followed_by(_log(spark, plays), _log(spark, saves), **kw)
        assert rows(out) == sorted(expected), slice_ms


def test_followed_by_looks_past_empty_slices(spark):
    plays = _log(spark, [("u", "t1", 0), ("u", "t2", 10), ("u", "t2", 10), ("v", "t1", 0)])
    saves = _log(spark, [("u", "t2", 1_800_000), ("u", "t1", 1_900_000), ("v", "t1", 3_600_001), (None, "t1", 5)])
    # The first copy of the repeated play is followed by the second copy.
    want = [("u", "t2", 10, 1_800_000)]
    assert rows(events.followed_by(plays, saves)) == want
    assert rows(events.followed_by(plays, saves, slice_ms=7)) == want


def test_sessions_boundary(spark):
    plays = _log(spark, [("u1", "t", 0), ("u1", "t", 3_599_999), ("u1", "t", 7_199_999), ("u2", "t", 5), ("u2", "t", None)])
    assert rows(events.sessionize(plays)) == [("u1", 0, 3_599_999, 2), ("u1", 7_199_999, 0, 1), ("u2", 5, 0, 1)]


def test_sessions_span_slices(spark):
    # 30-minute steps across two days form one session; slicing must not cut it.
    ts = [i * 1_800_000 for i in range(100)]
    plays = _log(spark, [("u", "t", t) for t in ts] + [("u", "t", ts[-1] + 3_600_000)])
    assert rows(events.sessionize(plays)) == [("u", 0, ts[-1] - 0, 100), ("u", ts[-1] + 3_600_000, 0, 1)]


def test_word_count_and_tokeniser(spark):
    lines = spark.createDataFrame([("a b c d e",), ("a b a b",), (None,)], "text string")
    assert rows(T.word_count(lines)) == [("a", 3), ("b", 3), ("c", 1), ("d", 1), ("e", 1)]
    one = spark.createDataFrame([("a b,c d\te\n\nf",)], "text string")
    assert one.select(tokens("text")).first()[0] == ["a", "b", "c", "d", "e", "f"]
    fmt = format_counts(spark.createDataFrame([("a", 10)], "k string, n bigint"), "k", "n")
    assert fmt.first()[0] == "a: 10"


def test_word_count_file_to_file(spark, work):
    src = f"{work}/in"
    spark.createDataFrame([("a b c d e",), ("a b a b",)], "value string").write.text(src)
    counts = T.word_count(read_lines(spark, src), "value")
    write_lines(format_counts(counts, "word", "n"), f"{work}/out")
    got = sorted(r[0] for r in spark.read.text(f"{work}/out").collect())
    assert got == ["a: 3", "b: 3", "c: 1", "d: 1", "e: 1"]


def test_inverted_index(spark):
    docs = spark.createDataFrame([(1, " a b a."), (2, "b B"), (3, ""), (4, ".."), (5, None)], "id bigint, text string")
    assert rows(T.inverted_index(docs, "id")) == [("", (1, 3)), ("B", (2,)), ("a", (1, 1)), ("b", (1, 2))]
    assert rows(T.inverted_index_distinct(docs, "id")) == [("B", (2,)), ("a", (1,)), ("b", (1, 2))]


def test_tf_idf(spark):
    docs = spark.createDataFrame([("d1", "a a b"), ("d2", "B c"), ("d3", "")], "doc string, text string")
    assert rows(T.tf_idf(docs)) == [
        ("a", "d1", 0.732408), ("b", "d1", 0.135155), ("b", "d2", 0.202733), ("c", "d2", 0.549306)]


def test_pagerank(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")], "src string, dst string")
    assert rows(graph.pagerank(edges)) == [("a", 1.252872), ("b", 0.680163), ("c", 1.263839)]
    all_nodes = rows(graph.pagerank(edges, keep_all_nodes=True))
    assert ("d", 0.15) in all_nodes and len(all_nodes) == 4
    chain = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    assert rows(graph.pagerank(chain, rounds=1)) == [("b", 1.0), ("c", 1.0)]
    assert rows(graph.pagerank(chain, rounds=2)) == [("c", 1.0)]
    assert rows(graph.pagerank(chain, rounds=3)) == []
    assert rows(graph.link_degrees(edges)) == [("a", 2, 1), ("b", 1, 1), ("c", 1, 3), ("d", 1, 0)]


def test_pagerank_splits_sources_with_many_targets(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("a", "c"), ("a", "d"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "c")],
        "src string, dst string",
    )
    assert rows(graph.pagerank(edges, max_fan_out=1)) == rows(graph.pagerank(edges))


def test_edges_stay_in_their_buckets_when_ranks_join_them(spark):
    from sparkrecipes.sources.interim import stored_by_key

    edges = spark.range(1000).select(F.col("id").alias("_s"), (F.col("id") % 7).alias("_d"))
    ranks = spark.range(1000).select(F.col("id").alias("_s"), F.lit(1.0).alias("_r"))
    with stored_by_key(edges, "tests", "_s") as links:
        joined = links.join(ranks.hint("merge"), "_s")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 1000
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.index("FileScan")


def test_bloom_filter(spark):
    right = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    left = spark.range(101_000).select(F.col("id").cast("string").alias("k"))
    semi = sets.bloom_semi_join(left, right, "k")
    diff = sets.bloom_difference(left, right, "k")
    kept = {r[0] for r in semi.collect()}
    assert {str(i) for i in range(1000)} <= kept
    false_positives = len(kept) - 1000
    assert false_positives <= 0.02 * 100_000
    assert semi.count() + diff.count() == 101_000
    assert not kept & {r[0] for r in diff.collect()}
    assert sets.bloom_semi_join(left, right, "k", exact=True).count() == 1000
    assert sets.bloom_difference(left, right, "k", exact=True).count() == 100_000


def test_bloom_keeps_null_keys_out_of_semi_and_in_difference(spark):
    right = spark.createDataFrame([("x",)], "k string")
    left = spark.createDataFrame([("x",), (None,), ("y",)], "k string")
    assert rows(sets.bloom_semi_join(left, right, "k")) == [("x",)]
    assert (None,) in rows(sets.bloom_difference(left, right, "k"))


def test_exact_semi_and_anti(spark):
    right = spark.createDataFrame([("x",), ("x",)], "k string")
    left = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), ("y", 3)], "k string, v int")
    assert rows(sets.semi_join(left, right, "k")) == [("x", 1), ("x", 1)]
    assert rows(sets.anti_join(left, right, "k")) == [(None, 2), ("y", 3)]


def test_maps(spark):
    df = spark.createDataFrame(
        [("e", {"a": 1.0, "b": 2.0, "c": 3.0}), ("e", {"a": 1.5, "b": 2.5, "d": 3.5}), ("f", None), ("g", {"x": None})],
        "user string, w map<string,double>",
    )
    got = {r["user"]: r["w"] for r in features.merge_maps(df, "user", "w").collect()}
    assert got == {"e": {"a": 2.5, "b": 4.5, "c": 3.0, "d": 3.5}, "f": {}, "g": {"x": 0.0}}
    hours = spark.createDataFrame([("u", "h01"), ("u", "h01"), ("u", "h05")], "user string, h string")
    assert features.count_map(hours, "user", F.col("h")).first()["features"] == {"h01": 2, "h05": 1}


def test_pairs_per_key(spark):
    left = spark.createDataFrame([("u", "s1"), ("u", "s1"), ("v", "s2")], "user string, track string")
    right = spark.createDataFrame([("u", "i1"), ("u", "i2"), ("w", "i3")], "user string, item string")
    out = joins.pairs_per_key(left, right, "user", "track", "item")
    assert out.count() == 4


def test_spread_join_splits_hot_keys_without_changing_the_result(spark):
    left = spark.createDataFrame(
        [("u", "s1"), ("u", "s1"), ("u", "s2"), ("u", "s3"), ("v", "s2"), (None, "s9")], "user string, track string")
    right = spark.createDataFrame(
        [("u", "i1"), ("u", "i2"), ("v", "i3"), ("w", "i4"), (None, "i9")], "user string, item string")
    plain = rows(left.join(right, "user"))
    assert rows(joins.spread_join(left, right, "user", max_key_rows=1)) == plain
    assert rows(joins.spread_join(left, right, "user")) == plain
    assert rows(joins.pairs_per_key(left, right, "user", "track", "item", max_key_rows=2)) == plain
    saves = spark.createDataFrame(
        [("u", "a"), ("u", "b"), ("u", "c"), ("v", "a"), ("v", "b"), ("v", "b")], "user string, track string")
    from sparkrecipes.operators.vectors import co_occurring_pairs

    want = [("a", "b"), ("a", "c"), ("b", "c")]
    assert rows(co_occurring_pairs(saves, "user", "track", max_group_rows=1)) == want
    assert rows(co_occurring_pairs(saves, "user", "track")) == want


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_nearest_neighbours_match_a_plain_search(spark, block_rows):
    from sparkrecipes.operators import vectors

    # Small whole numbers give many equal cosines; "t0" and "t1" are as good
    # as the same vector, one too large and one too small to be squared.
    random = np.random.default_rng(5)
    found = {f"t{i}": [float(x) for x in random.integers(-1, 2, 3)] for i in range(2, 40)}
    found |= {"t0": [2.0**600, 0.0, 0.0], "t1": [2.0**-600, 0.0, 0.0]}
    raw = [*found.items(), *list(found.items())[:5], ("h", None), ("i", [1.0, float("nan"), 0.0])]
    usable = {t: np.array(v) / max(map(abs, v)) for t, v in found.items() if any(v)}
    df = spark.createDataFrame(raw, "track string, vec array<double>").where("vec IS NULL OR track NOT IN ('t0', 't1')")
    df = vectors.usable_vectors(df, "track", "vec", 3).select("track", "vec")
    df = df.union(spark.createDataFrame([(t, found[t]) for t in ("t0", "t1")], df.schema))

    def cosine(a, b):
        return max(-1.0, min(1.0, sum(a * b) / math.sqrt(sum(a * a) * sum(b * b))))

    want = []
    for t, v in usable.items():
        ranked = sorted((-cosine(v, w), u) for u, w in usable.items() if u != t)[:4]
        want += [(t, i + 1, u, -c) for i, (c, u) in enumerate(ranked)]
    assert rows(vectors.nearest_neighbours(df, "track", "vec", 4, block_rows=block_rows)) == sorted(map(norm, want))
    few = df.where("track IN ('t0', 't1')")
    assert rows(vectors.nearest_neighbours(few, "track", "vec", 4)) == [("t0", 1, "t1", 1.0), ("t1", 1, "t0", 1.0)]
    assert rows(vectors.nearest_neighbours(few.limit(0), "track", "vec", 4)) == []


def test_a_block_keeps_only_its_best_neighbours_as_others_pass():
    from sparkrecipes.operators import vectors

    rng = np.random.default_rng(3)
    plain = rng.integers(-2, 3, (3000, 4)).astype(float) + [9, 0, 0, 0]  # few different vectors, so many tie
    keys, vecs = pa.array([f"{i:04}" for i in range(3000)]), pa.array(plain.tolist())
    best = vectors._Best(keys[:50], vecs[:50], 3)
    for at in range(0, 3000, 700):
        best.add(keys[at : at + 700], vecs[at : at + 700])
    dots = sum(plain[:50, None, c] * plain[None, :, c] for c in range(4))
    squares = (plain**2).sum(axis=1)
    score = np.clip(dots / np.sqrt(squares[:50, None] * squares), -1, 1)
    score[np.arange(50), np.arange(50)] = -2
    want = np.argsort(-score, axis=1, kind="stable")[:, :3]
    assert best.found.tolist() == [[f"{j:04}" for j in row] for row in want]
    assert best.score.shape == (50, 3)
