"""The corpus operators on small hand-made rows, odd ones included, against
plain Python versions of the same rules. All texts are made up for the tests."""

import gc
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrecipes.llm import (
    decontamination,
    language,
    lines,
    mixing,
    near_duplicates,
    private_data,
    quality,
    sharding,
    suffix_tree_model,
    token_counts,
)
from sparkrecipes.llm.components import connected_groups
from sparkrecipes.llm.fm_index import FIRST, FmIndex

SCHEMA = "doc_id bigint, text string, lang string, source string, row string"
RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and non-ASCII texts, a null
    key, and a column whose name the operators use themselves."""
    texts = [None, "", " \n\t ", "a", "...", "été 漢字 😀 ñ", prose(30000, 1), prose(60, 2), prose(60, 2), "x\n" * 50]
    rows = [(i if i else None, t, None, None if i % 2 else "s", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


def docs(spark, texts, **columns):
    rows = [
        (i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], "r")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("some", [True, False])
def test_odd_rows_keep_their_place(spark, odd, some):
    table = odd if some else odd.limit(0)
    n = 11 if some else 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    bench = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "item_id int, text string")
    assert quality.apply_quality_rules(table, labels).count() == n
    assert lines.remove_repeated_lines(table).count() == n
    assert private_data.find_private_data(table).count() == n
    assert mixing.mix(table).count() == n
    assert language.identify_language(table, ()).where("lang_pred = 'und'").count() == n
    assert near_duplicates.near_duplicate_classes(table).count() == n
    assert decontamination.find_benchmark_passages(table, bench).where("size(found.passages) > 0").count() == (1 if some else 0)
    scored = suffix_tree_model.score_texts(table, F.lit(True)).collect()
    assert len(scored) == n and all(np.isfinite(r["score"]) and np.isfinite(r["base_score"]) for r in scored)


def test_shards_hold_every_row_once(spark, odd, work):
    placed = sharding.write_shards(odd, work, n_shards=3, bucket_bytes=1000).collect()
    assert Counter(r["record"]["text"] for r in placed) == Counter(r["text"] for r in odd.collect())
    for s in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_one_more_shard_only_takes_rows(spark):
    at = spark.range(2000).select(
        sharding.shard_of(F.col("id"), 7).alias("a"), sharding.shard_of(F.col("id"), 8).alias("b")
    ).collect()
    assert all(r["b"] in (r["a"], 7) for r in at)
    assert min(Counter(r["a"] for r in at).values()) > 200


def test_no_source_strays_a_block_from_its_weight(spark):
    source = ["a"] * 600 + ["b"] * 300 + ["c"] * 100
    got = mixing.mix(
        docs(spark, ["t"] * 1000, source=source), {"a": 6, "b": 3, "c": 1}, block_rows=10, slice_turns=10
    )
    turns = [r[0] for r in got.orderBy("turn", "place").select("record.source").collect()][::10]
    for share, name in ((0.6, "a"), (0.3, "b"), (0.1, "c")):
        for n in range(1, 101):
            assert abs(turns[:n].count(name) - share * n) < 1


@pytest.mark.parametrize(
    "sources",
    [
        [(1 / 3, 700)] + [(2 / 57, 70)] * 19,
        [(300, 1500)] + [(1, 5)] * 300,
        [(1000, 3000), (1, 3)],
        [(5000, 3000), (1, 2), (0, 2)],
        [(5, 100), (3, 900), (0.2, 300)],
    ],
    ids=["no whole cycle", "many small", "rare", "very rare", "ends early"],
)
def test_exact_weights_hold_however_long_the_mix(spark, sources):
    rows = [(f"s{i:03}", float(w), b) for i, (w, b) in enumerate(sources)]
    plan = mixing.schedule(spark.createDataFrame(rows, "source string, weight double, blocks bigint")).orderBy("turn").collect()
    assert [r["turn"] for r in plan] == list(range(sum(b for _, _, b in rows)))
    given, due = Counter(), Counter()
    for r in plan:
        assert r["block"] == given[r["source"]]
        given[r["source"]] += 1
        # Each turn is shared among the sources that still have blocks due.
        left = 1.0
        while left > 1e-9:
            open_ = [(s, w, b) for s, w, b in rows if w and b - due[s] > 1e-9]
            if not open_:
                break
            total = sum(w for _, w, _ in open_)
            part = min(left, *[(b - due[s]) * total / w for s, w, b in open_])
            for s, w, _ in open_:
                due[s] += part * w / total
            left -= part
        assert all(abs(given[s] - due[s]) < 1.2 for s, w, _ in rows if w)


def test_later_repeats_of_three_lines_go(spark):
    passage = "one one\ntwo two\nthree three\nfour four"
    got = lines.remove_repeated_lines(docs(spark, ["top\n" + passage, passage + "\nend", "one one\ntwo two", None]))
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == ["top\n" + passage, "end", "one one\ntwo two", None]


def test_removed_lines_match_a_plain_search(spark):
    """Few different lines, so that texts repeat each other and themselves."""
    r = random.Random(8)
    texts = ["\n".join(r.choices(["a", "b", " a ", "", "c"], [3, 2, 1, 1, 1], k=r.randrange(12))) for _ in range(60)]
    texts[:3] = ["a\na\na\na", "q\nw\nq\nw\nq\nw", "a\na\na"]
    seen, want = {}, []
    for n, text in enumerate(texts):
        some = [(i, x.strip(" ")) for i, x in enumerate(text.split("\n")) if x.strip()]
        across, within, firsts = set(), set(), set()
        for k in range(len(some) - 2):
            at = [i for i, _ in some[k : k + 3]]
            owner, first = seen.setdefault(tuple(x for _, x in some[k : k + 3]), (n, at))
            if owner != n:
                across |= set(at)
            elif first != at:
                within |= set(at)
                firsts |= set(first)
        want.append(sorted(across | (within - firsts)))
    got = lines.remove_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [x["removed_lines"] for x in got] == want
    assert [x["text"] for x in got[:3]] == ["a\na\na", "q\nw\nq\nw", ""]
    for x, text, gone in zip(got, texts, want):
        assert x["text"] == "\n".join(y for i, y in enumerate(text.split("\n")) if i not in gone)


def test_columns_named_like_results_give_way(spark):
    table = docs(spark, ["a\nb\nc"]).withColumns({c: F.lit("old") for c in ("removed_lines", "_key", "score", "_letters", "shard", "slot")})
    cleaned = lines.remove_repeated_lines(table)
    assert cleaned.first().asDict() | {"removed_lines": []} == cleaned.first().asDict() and cleaned.first()["_key"] == "old"
    assert language.identify_language(table, ()).select("score", "_letters").first() == (0.0, "old")


def test_rules_find_what_labels_call_bad(spark):
    texts = [prose(50, i) if i % 3 else " ### ".join(prose(50, i).split()) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, quality int")
    got = quality.apply_quality_rules(docs(spark, texts), labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in got)


def test_formats_and_contexts_name_identifiers(spark):
    known = [f"please call me at +1 (555) 010-{1000 + i} today" for i in range(12)]
    texts = [*known, "please call me at 555-010-7777 today", "version 3.14 of 2020", "a@b.c_d@e.f 1.2.3.4 1.2.3.999", "4111 1111 1111 1111 😀 x@y.zz"]
    got = {r["doc_id"]: r for r in private_data.find_private_data(docs(spark, texts)).collect()}
    assert [s["value"] for s in got[12]["added"]] == ["555-010-7777"] and not got[13]["added"]
    assert [(s["kind"], s["value"]) for s in got[14]["base"]] == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4")]
    assert [(s["start"], s["end"]) for s in got[15]["base"]] == [(22, 28), (0, 19)]


def test_secrets_are_found_where_their_context_names_them(spark):
    # Tokens and checksums are random strings made up for this test.
    token = [f"{random.Random(i).getrandbits(160) | 1 << 159:040x}" for i in range(20)]
    texts = [f'{prose(5, i)} token = "{t}"### {prose(5, i + 50)}' for i, t in enumerate(token[:15])]
    texts += [f"{prose(5, 99)} {token[15]} {prose(5, 98)}", 'set token = "s3cr3t-k3y" here', 'token = "unset" 😀']
    got = [r["added"] for r in private_data.find_private_data(docs(spark, texts)).orderBy("doc_id").collect()]
    assert [[s["value"] for s in spans] for spans in got] == [*[[t] for t in token[:15]], [], ["s3cr3t-k3y"], []]
    assert all(text[s["start"] : s["end"]] == s["value"] and s["kind"] == "secret" for text, spans in zip(texts, got) for s in spans)


def test_index_finds_what_a_scan_finds():
    seq = np.random.default_rng(1).integers(FIRST, FIRST + 3, 500)
    index = FmIndex(seq)
    for phrase in ([2, 3, 4], [2, 2], [4], [9, 2], [3, 3, 3, 3, 3, 3, 3, 3]):
        low, high = index.search(np.array([phrase]))
        found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert found == [i for i in range(500) if seq[i : i + len(phrase)].tolist() == phrase]


def test_benchmark_passages_are_cut(spark):
    item, short = prose(14, 7), "zebra crossing"
    bench = spark.createDataFrame([("i", item), ("j", short), ("k", None)], "item_id string, text string")
    texts = ["Été. " + item.upper() + "! fin", "a Zebra, crossing b", " ".join(item.split()[:9]), None]
    found = decontamination.find_benchmark_passages(docs(spark, texts), bench)
    cut = decontamination.without_passages(F.col("text"), F.col("found.passages")).alias("cut")
    got = found.orderBy("doc_id").select("found.items", cut).collect()
    assert [tuple(r) for r in got] == [(["i"], "Été. \n! fin"), (["j"], "a \n b"), ([], texts[2]), ([], None)]


def test_languages_of_texts_not_learned_from(spark):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "éèçàù"}
    make = lambda letters, i: " ".join("".join(random.Random(i + k).choices(letters, k=4)) for k in range(30))
    names = [n for n in alphabets for _ in range(20)]
    texts = [make(alphabets[n], 100 * i) for i, n in enumerate(names)]
    table = docs(spark, texts, lang=names)
    samples = language.language_samples(table.where("doc_id % 2 = 0"))
    got = language.identify_language(table, samples).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in got)


def test_texts_without_a_letter_have_no_language(spark):
    samples = (("aa", b"abc abd"), ("bb", b"xyz"))
    got = language.identify_language(docs(spark, ["\u2764\ufe0f 123", "\u0301", "e\u0301", "abc"]), samples).orderBy("doc_id")
    assert [r["lang_pred"] == "und" for r in got.collect()] == [True, True, False, False]


def test_near_copies_share_a_class(spark):
    base = prose(300, 9).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (10, 100, 200)]
    texts = [" ".join(base), *near, near[0], prose(300, 10), " ".join(base[:150]), None, ""]
    got = {r["record"]["doc_id"]: r for r in near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()}
    assert [got[i]["class_key"] for i in range(9)] == [0, 0, 0, 0, 0, 5, 6, 7, 8]
    assert sum(r["first"] for r in got.values()) == 5


def test_two_groups_that_share_a_passage_stay_apart(spark):
    passage, ends = prose(150, 20), [prose(150, 21), prose(150, 22)]
    changed = lambda text, k: " ".join("x" if i == 7 * k else w for i, w in enumerate(text.split()))
    texts = [changed(f"{passage} {end}", k) for end in ends for k in range(12)]
    got = near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()
    assert {r["record"]["doc_id"]: r["class_key"] for r in got} == {i: 12 * (i // 12) for i in range(24)}


def test_word_baseline_is_exact_and_the_tree_beats_it_on_new_text(spark):
    texts = [prose(80, i) for i in range(200)]
    got = suffix_tree_model.score_texts(docs(spark, texts), F.col("doc_id") % 5 != 1, frequent_words=50).collect()
    tokens = {i: [*re.findall(r"\S+", t), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in got:
        t = tokens[r["record"]["doc_id"]]
        assert r["n_tokens"] == len(t) and r["n_known"] == sum(counts[w] > 0 for w in t) and r["train_tokens"] == n
        want = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        assert r["base_score"] == pytest.approx(want)
    shuffled = docs(spark, [texts[1], "".join(random.Random(1).sample(texts[1], len(texts[1])))] + texts[2:])
    real, noise = suffix_tree_model.score_texts(shuffled, F.col("doc_id") > 1).orderBy("record.doc_id").head(2)
    assert real["score"] > noise["score"]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_across_blocks_are_stitched(spark, tmp_path, block):
    tokens = {"a": [5, 9, 9, 1, 2, 3, 4, 5, 6, 9, 7], "b": [9], "c": [1, 2, 3, 4], "d": []}
    for name, values in tokens.items():
        (tmp_path / name).write_bytes(np.array(values, np.uint16).tobytes())
    got = token_counts.count_document_tokens(spark, str(tmp_path), 9, block_tokens=block).collect()
    by_file = {
        n: [(r["start"], r["n_tokens"], r["ended"]) for r in sorted(got, key=lambda r: r["document"]) if r["file"].endswith("/" + n)]
        for n in tokens
    }
    assert by_file == {
        "a": [(0, 1, True), (2, 0, True), (3, 6, True), (10, 1, False)], "b": [(0, 0, True)], "c": [(0, 4, False)], "d": []
    }


def test_near_copies_of_one_text_are_dealt_over_its_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TOGETHER", 3)
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join([*words[:-1], f"end{i}"]) for i in range(20)] + ["something else that is alone in here"]
    got = near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()
    keys = {r["record"]["doc_id"]: r["class_key"] for r in got}
    lowest, alone = min(keys), max(keys)
    assert keys == {k: alone if k == alone else lowest for k in keys}
    assert sum(r["first"] for r in got) == 2


def test_no_near_copy_is_lost_around_a_common_passage(spark):
    # All texts share most of their words, but only the two of a pair enough.
    passage, texts = prose(200, 30), []
    for i in range(1500):
        own = prose(40 + 7 * i % 60, 1000 + i).split()
        changed = (200 + len(own)) // 10
        texts += [" ".join([passage, *own]), " ".join([passage, *own[:-changed], prose(changed, 5000 + i)])]
    got = near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()
    assert {r["record"]["doc_id"]: r["class_key"] for r in got} == {i: i - i % 2 for i in range(3000)}


def test_copies_take_no_place_in_the_language_samples(spark):
    texts = [prose(20, i) for i in range(30)]
    samples = lambda some: language.language_samples(docs(spark, some, lang=["aa"] * len(some)), texts=10)
    assert samples([t for t in texts for _ in range(20)]) == samples(texts)


def test_groups_of_few_rows_take_few_files(spark):
    links = spark.range(300).select((F.col("id") * 2).alias("a"), (F.col("id") * 2 + 1).alias("b"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        groups = connected_groups(links)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r["row"]: r["group"] for r in groups.collect()} == {i: i - i % 2 for i in range(600)}
    assert len(groups.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_only_the_last_samples_tables_are_kept():
    known = weakref.ref(language._parsers((("aa", b"abc"),))[0])
    language._parsers((("bb", b"xyz"),))
    gc.collect()
    assert known() is None
