"""The dataset manifest, the conversation trie and the toxicity score against
plain Python versions of the same rules. All texts, chats and insults are made
up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkrecipes.llm import conversation_trie, merkle, toxicity


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


MANIFEST = "doc_id bigint, lang string, text string, received string, root string, path int"


@pytest.mark.parametrize("stored_levels", [1, 2, 6])
def test_manifest_equals_a_tree_built_in_memory(spark, stored_levels):
    # Odd rows: a null group, empty and null texts, a lone leaf, a repeated row.
    rows = [(i, "én"[i % 2 :], f"text {i} é", None) for i in range(37)]
    rows += [(50, None, "", ""), (51, None, None, None), (52, "z", "x" * 5000, "x"), (51, None, None, None)]
    rows = [(i, g, t, t if i != 7 and i != 52 else "altered", "a column", 1) for i, g, t, _ in rows]
    found = merkle.audit(
        spark.createDataFrame(rows, MANIFEST), "doc_id", "lang", ["doc_id", "lang", "text"], {"text": "received"}, stored_levels
    ).collect()
    groups = {}
    for i, g, t, *_ in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(g, []).append(leaf(i, g, t))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels(groups[g]) for g in names}
    root = levels([trees[g][-1][0] for g in names])[-1][0]
    want = sorted((i, leaf(i, g, t), trees[g][-1][0], root, i not in (7, 52)) for i, g, t, *_ in rows)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.verified) for r in found) == want
    for r in found:
        node = r.leaf
        for step in r.path:
            node = sha(step.node or "", node) if step.left else sha(node, step.node or "")
        assert node == r.root


def test_manifest_of_an_empty_table(spark):
    empty = spark.createDataFrame([], MANIFEST)
    assert merkle.audit(empty, "doc_id", "lang", ["text"], {"text": "received"}).collect() == []


def trie(rows, recipes):
    """The trie's rows, from texts put together in full."""
    own = {}
    for c, t, role, text in rows:
        if c is not None:
            own.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(v)] for c, v in own.items()}
    built = {c: tuple(own.get(b, [])[:h] + own.get(c, [])[h:]) for c, b, h in recipes}
    members, children = {}, {}
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members.setdefault(built[c][:d], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        own = (not children.get(node), (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        return tuple(map(sum, zip(own, *[below(n) for n in children.get(node, [])])))

    return {
        (
            m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children.get(n, [])), *below(n),
            sha(",".join(str(c) for c in m if len(built[c]) == len(n))),
        )
        for n, m in members.items()
    }


TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("piece", [4096, 3])
def test_trie_equals_one_of_rebuilt_texts(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "SLICE", piece)
    rng = random.Random(3)
    rows = [
        (c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "héllo", "", None]))
        for c in [*range(40), -5]
        for t in rng.sample([None, *range(9)], rng.randint(1, 6))
    ]
    rows += [(100, t, "user", "more") for t in range(300)] + [(None, 1, "user", "lost")]
    # A missing base, one shorter than the head, and heads longer than a conversation.
    recipes = [(c, c - c % 10 if c != 13 else 999, c % 7) for c in range(40)] + [(-5, -5, 2), (100, 3, 9), (101, 100, 4)]
    found = conversation_trie.prefix_trie(
        spark.createDataFrame(rows, TURNS).repartition(5), spark.createDataFrame(recipes, "conv bigint, base bigint, head int")
    )
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == trie(rows, recipes)


def test_trie_without_conversations(spark):
    found = conversation_trie.prefix_trie(
        spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv bigint, base bigint, head int")
    )
    assert found.collect() == []


INSULTS = ["blorpface", "zibwit", "gunkbrain", "mudloaf"]


def posts(n, seed):
    rng = random.Random(seed)
    words = ["".join(random.Random(k).choices("abcdefgh", k=6)) for k in range(300)]
    for i in range(n):
        toxic = rng.random() < 0.2
        yield i, " ".join(rng.choices(words, k=60) + rng.sample(INSULTS, 2) * toxic), int(toxic)


def test_blocks_lead_to_the_closest_examples():
    texts = pa.array([t for _, t, _ in posts(300, 1)] + ["", "unknown"])
    asked = pa.array([t for _, t, _ in posts(80, 2)] + [None, ""])
    terms = np.unique(np.concatenate([term for *_, term, _ in toxicity.term_counts(texts)]))[::2]
    index = toxicity.BlockMaxIndex(texts, terms, 1000, np.arange(1, len(terms) + 1))

    def dense(column):
        table = np.zeros((len(column), len(terms)))
        for first, doc, term, weight in index._vectors(column):
            table[first + doc, term] = weight
        return table

    every = dense(asked) @ dense(texts).T
    near, cosine = index.nearest(asked, 5)
    assert np.allclose(cosine, -np.sort(-every, axis=1)[:, :5])
    assert np.allclose(np.take_along_axis(every, near, 1), cosine)


def test_toxic_posts_are_found_with_evidence(spark):
    rows = [(i, t, y, "a column", 3) for i, t, y in posts(1200, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, label string, score int")
    odd = spark.createDataFrame([(9000, None, None, None, 0), (9001, "", None, None, 0), (9001, "mudloaf " * 50000, None, None, 0)], docs.schema)
    labels = docs.where("doc_id < 900").select("doc_id", "toxic").union(spark.createDataFrame([(901, None)], "doc_id bigint, toxic int"))
    examples = toxicity.pick_examples(docs, labels, "doc_id", "text", "toxic")
    found = toxicity.score_toxicity(docs.union(odd), examples).where("doc_id >= 900").collect()
    assert len(found) == 303 and {r.label for r in found[:300]} == {"a column"}
    held_out = [r for r in found if r.toxic is not None]
    assert sum((r.score >= 0.3) == r.toxic for r in held_out) >= 297
    assert all(r.evidence[0].label == 1 for r in held_out if r.toxic)
    scores = {(r.doc_id, r.text and r.text[:3]): r.score for r in found if r.toxic is None}
    assert scores[9000, None] == scores[9001, ""] < 0.3 < scores[9001, "mud"]


def test_no_labels_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "mudloaf")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    examples = toxicity.pick_examples(docs, none, "doc_id", "text", "toxic")
    assert toxicity.score_toxicity(docs, examples).select("score").collect() == [(0.0,)]
    assert toxicity.score_toxicity(docs.limit(0), examples).select(F.count("*")).first()[0] == 0
