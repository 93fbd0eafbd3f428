"""Filter audit, language identification and resampling on made-up rows, against plain Python."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillstat.llm import filter_audit, language, resampling

COLUMNS = "doc_id long, text string, lang string, source string, bits int, rank long, part string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, shouting, symbols, repetition, other scripts and odd rows."""
    rng = random.Random(8)

    def words(n, letters="abcdefgh"):
        return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))

    texts = [None, "", " \n", "12 - 34", "one", "É日本 one", words(60), words(60), "same words " * 40,
             words(30).upper(), words(80) + " #", words(25) + "\x00x", "x" * 5000, words(3000)]
    texts += [rng.choice(texts) for _ in range(30)] + [words(rng.randint(1, 90), "abcdeABÉ$") for _ in range(40)]
    ids = rng.sample(range(70_000), len(texts))
    return [(i, t, None, rng.choice(["a", "b", None, ""]), 1, 2, "p") for i, t in zip(ids, texts)]


def test_audit_equals_running_every_order(spark, rows):
    rng = random.Random(2)
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1, None])) for r in rows[::2]] + [(-5, 1, 1)]
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))

    def fails(i, text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {f for f, bad in zip("ABCDE", (
            len(found) < 50, 100 * len(set(found)) < 65 * len(found),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text), first[text] != i)) if bad}

    docs = [(r[3] or "", r[0], fails(r[0], r[1] or "")) for r in rows]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, shapley = {}, Counter()
    for order in itertools.permutations("ABCDE"):
        for part in {d[0] for d in docs}:
            left = {i: f for p, i, f in docs if p == part}
            everyone = dict(left)
            for step, name in enumerate(order, 1):
                removed = {i for i, f in left.items() if name in f}
                redundant = sum(name in f and i not in left for i, f in everyone.items())
                left = {i: f for i, f in left.items() if i not in removed}
                want[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(f == {name} for f in everyone.values()),
                    len(removed & good), len(removed & toxic)]
                shapley[part, name] += len(removed)
    got = filter_audit.audited(spark.createDataFrame(rows, COLUMNS).repartition(5), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == {
        k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert len(got) == len(want)


def test_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x"), (3, "same"), (3, "same"), (4, "same")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.audited(docs.withColumn("source", F.lit("s")), labels).where("filter_order = 'EABCD'")
    assert [(r.step, r.kept, r.removed) for r in got.orderBy("step").collect()][:2] == [(1, 1, 1), (2, 0, 1)]
    assert filter_audit.audited(docs.limit(0).withColumn("source", F.lit("s")), labels).count() == 0


def test_sorted_lists_merge():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lists = [np.unique(rng.integers(0, 30, rng.integers(0, 25))) for _ in range(3)]
        assert filter_audit.missing(*lists[:2]).tolist() == sorted({*lists[0]} - {*lists[1]})
        assert filter_audit.union(lists).tolist() == sorted({*lists[0], *lists[1], *lists[2]})


def test_phrases_are_the_longest_ones():
    rng = random.Random(3)
    for _ in range(60):
        known = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        texts = ["".join(rng.choices("abcd", k=rng.randint(1, 30))) for _ in range(6)]
        texts.sort(key=len, reverse=True)
        want = []
        for text in texts:
            found = 0
            while text:
                size = max([k for k in range(1, len(text) + 1) if text[:k] in known], default=1)
                text, found = text[size:], found + 1
            want.append(found)
        sizes = np.array(list(map(len, texts)))
        got = language.Phrases.of("x", known.encode()).count(
            np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum(sizes) - sizes, sizes)
        assert got.tolist() == want


def test_plain_text_does_not_depend_on_its_neighbours():
    texts = ["a1b", " x  y ", None, "", "...", "É-É", "end"]
    data, at = language.plain_bytes(pa.array(texts))
    assert [data[a:b].tobytes().decode() for a, b in zip(at[:-1], at[1:])] == ["a b", "x y ", "", "", "", "É É", "end"]


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    kinds = {"aa": ["tor", "mel", "una"], "bb": ["shk", "tor", "eyt"], "cc": ["ни", "ка", "во"]}  # invented languages
    docs = [(i, "".join(rng.choices(kinds[k] + [" "], k=60)), k) for i, k in enumerate(list(kinds) * 40)]
    odd = [(1000, None, "aa"), (1001, "12 ...", "bb"), (1002, "tor", None), (1003, "mel una " * 5000, None)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in language.identified(table, language.learned(table.where("doc_id % 2 = 0"))).collect()}
    assert all(got[i].lang_pred == k for i, _, k in docs) and len(got) == len(docs) + 4
    assert (got[1000].lang_pred, got[1001].lang_pred, got[1000].score) == ("und", "und", 0)
    assert got[1003].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())
    unlearned = language.identified(table, language.learned(table.where("lang = 'zz'")))
    assert {(r.lang_pred, r.score) for r in unlearned.collect()} == {("und", 0.0)}


def _sample(rows, target, percent=25):
    """The draw by its definition, in plain Python."""
    def features(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return [zlib.crc32(f.encode()) % 10000 for f in [*found, *map(" ".join, zip(found, found[1:]))]]

    ours, theirs = (Counter(b for t in texts for b in features(t)) for texts in ([r[1] for r in rows], target))
    S, T, out = sum(ours.values()), sum(theirs.values()), {}
    for i, text, *_ in rows:
        own = features(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (S + 10000) / ((ours[b] + 1) * (T + 10000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    long = sorted((i for i in out if out[i][0] >= 39), key=lambda i: (-out[i][2], i))
    ranks = {i: k for k, i in enumerate(long[:percent * len(long) // 100], 1)}
    return {i: (*v, ranks.get(i)) for i, v in out.items()}


def test_resampling_equals_its_definition(spark, rows, monkeypatch):
    target = [None, rows[6][1], "same words", ""]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    want = _sample(rows, target)
    assert {r.doc_id: tuple(r[1:]) for r in resampling.resampled(docs, texts).collect()} == want
    monkeypatch.setattr(resampling, "PIVOTS", 2)  # many passes
    monkeypatch.setattr(resampling, "PIECE", 50)  # texts in pieces
    assert {r.doc_id: tuple(r[1:]) for r in resampling.resampled(docs, texts).collect()} == want


def test_resampling_of_odd_tables(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(None, text), *[(1, text)] * 7, (2, "short")], "doc_id long, text string")
    none = docs.select("text").limit(0)
    got = resampling.resampled(docs, none, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4] and len(got) == 9
    assert resampling.resampled(docs.limit(0), none).count() == 0


def test_kth_row(spark):
    rng = random.Random(6)
    values = [(rng.choice([None, 1, 2, 3]), rng.randint(0, 40)) for _ in range(150)]
    df = spark.createDataFrame(values, "a long, b long")
    ordered = sorted(values, key=lambda v: (v[0] is not None, v[0] or 0, v[1]))
    for k in (1, 75, 150):
        assert resampling.kth(df, ["a", "b"], k) == ordered[k - 1]
    assert resampling.kth(df, ["a", "b"], 151) is None
