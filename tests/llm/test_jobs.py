"""The jobs over whole tables, against plain Python versions of their results.
All texts, names and numbers in them are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from sparkrecipes.llm import jobs

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdeé漢 ñ".replace(" ", ""), k=RNG.randint(1, 6))) for _ in range(60)]
DATA = [
    "a.b+c@mail.example.org", "x@y", "@", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "+1 (555) 010-9999", "+12", "+44 20 7946 0000 11 22 33", "#", "<|>", "$5", "😀", "A-Z", "0000000000000",
]
SPACE = r"[^\x20\x09-\x0D]+"


def _text(i):
    rng = random.Random(i)
    parts = rng.choices(WORDS, k=rng.randint(0, 80)) + rng.choices(DATA, k=rng.randint(0, 9))
    rng.shuffle(parts)
    if i % 3 == 0:
        parts += parts[:12]
    return "".join(p + rng.choice([" ", " ", " ", "\n", "\t", "\n\n", ", "]) for p in parts)


BENCHMARK = [(f"b{i}", " ".join(random.Random(i).choices(WORDS, k=n))) for i, n in enumerate([30, 12, 10, 3, 1])]
BENCHMARK += [("none", None), ("blank", " ,"), ("b0", BENCHMARK[0][1])]
TEXTS = [_text(i) for i in range(60)] + [None, "", " \n ", "a\na\na", "x " * 3000]
TEXTS += [f"{_text(i)} {BENCHMARK[i % 3][1].upper()} {_text(i + 1)}" for i in range(100, 109)] + [BENCHMARK[0][1]] * 2


@pytest.fixture(scope="module")
def folder(spark):
    from sparkrecipes.session import work_folder

    path = work_folder(spark, "tests")
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else "s", len(t or "")) for i, t in enumerate(TEXTS)]
    for name, data, schema in (
        ("documents", rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        ("labels", [(i, i % 2, 0) for i in range(40)], "doc_id bigint, quality int, toxic int"),
        ("benchmark", BENCHMARK, "item_id string, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _by_id(df):
    got = df.collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(TEXTS)))
    return [r.asDict() for r in sorted(got, key=lambda r: r["doc_id"])]


def test_text_statistics(spark, folder):
    for r, text in zip(_by_id(jobs.quality_rules(spark, folder)), TEXTS):
        text = text or ""
        words, lines = re.findall(SPACE, text), text.split("\n")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        want = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(bool(re.search(SPACE, x)) and x in lines[:i] for i, x in enumerate(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
        }
        assert {k: r[k] for k in want} == want
        assert r["kept"] in ((False,) if r["base_failed"] else (True, False))


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(s):
    return re.sub("[^0-9]", "", s)


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15),
}


def test_personal_data_in_fixed_formats(spark, folder):
    for r, text in zip(_by_id(jobs.personal_data(spark, folder)), TEXTS):
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, (pattern, valid) in FORMATS.items()
            for m in re.finditer(pattern, text or "")
            if valid(m.group())
        ]
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(filter(None, spans)) <= set(r["spans"].split(","))
        for kind in FORMATS:
            assert r[f"n_{kind}"] == sum(s.startswith(kind) for s in r["spans"].split(","))


def _words(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_benchmark_overlap(spark, folder):
    windows = {}
    for item, text in BENCHMARK:
        words = _words(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    for r, text in zip(_by_id(jobs.benchmark_overlap(spark, folder)), TEXTS):
        words, hit, items = _words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= owners
        want = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == want


def test_shards(spark, folder):
    got = _by_id(jobs.shards(spark, folder))
    for r, text in zip(got, TEXTS):
        data = (text or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, crc32(data))
        assert r["grown_shard"] in (r["shard"], 40)
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_parts_held_out_and_word_baseline(spark, folder):
    from math import log10

    def tokens(text):
        return [*re.findall(SPACE, re.sub("[A-Z]", lambda m: m.group().lower(), text or "")), None]

    for r in _by_id(jobs.languages(spark, folder)):
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        if not any(c.isalpha() for c in TEXTS[r["doc_id"]] or ""):
            assert r["lang_pred"] == "und"
    held_out = [crc32(str(i).encode()) % 5 == 1 for i in range(len(TEXTS))]
    counts = Counter(t for text, out in zip(TEXTS, held_out) if not out for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for r, text, out in zip(_by_id(jobs.text_scores(spark, folder)), TEXTS, held_out):
        words = tokens(text)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (out, len(words), n)
        assert r["n_known"] == sum(counts[t] > 0 for t in words)
        assert r["base_score"] == pytest.approx(sum(log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in words))
