"""Document operators on small made-up tables, against plain Python."""

import itertools
import random

import numpy as np
import pytest

from quillstat.llm import components, jaccard, licence_texts, licences, main_text, mixing, neighbours, passages, quality, toxicity
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage and odd rows."""
    rng = random.Random(4)
    base, passage = words(rng, 200), words(rng, 60)
    texts = [None, "", " \n\t", "one", "One two", "one TWO", " ".join(base), " ".join(base)]
    for edits in (1, 2, 3, 5, 8):
        new = list(base)
        for at in rng.sample(range(200), edits):
            new[at] = "changed"
        texts.append(" ".join(new))
    for _ in range(5):
        texts.append(" ".join([*words(rng, 90), *passage, *words(rng, 70)]))
    texts += [" ".join(words(rng, 150)) for _ in range(6)] + ["same " * 300]
    return [(i + 10, t, "en", None if i % 5 == 4 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 70)], "a long, b long")
    got = {r.id: r.component for r in components.components(links).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {60: 50, 70: 50}


def test_near_duplicates_equal_brute_force(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = jaccard.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {
        (i, len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 3


def test_prefix_tree_links_random_sets():
    rng = np.random.default_rng(5)
    for _ in range(100):
        base = rng.choice(50, 20, replace=False)
        sets = [np.unique(np.r_[rng.permutation(base)[:17], rng.choice(50, rng.integers(1, 5))]).astype(np.uint64)
                for _ in range(8)]
        group = list(range(8))
        for _, (a, b) in itertools.product(range(8), itertools.combinations(range(8), 2)):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])):
                group[a] = group[b] = min(group[a], group[b])
        assert jaccard.linked(sets, np.array(list(map(len, sets)))).tolist() == group


def test_repeated_passages_leave_one_copy(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    spans = passages.repeated_passages(docs)
    texts = {i: (t or "").split() for i, t, *_ in rows}
    for r in spans.collect():
        n = r.end_word - r.first_word
        assert n >= 50
        assert texts[r.doc_id][r.first_word:r.first_word + 50] == texts[r.copy_of_doc_id][r.copy_of_word:r.copy_of_word + 50]
    left = {r.doc_id: r.text for r in passages.without_passages(docs, spans).collect()}
    assert len(left) == len(rows) and left[10] is None
    passage = " ".join(texts[23][90:150])
    assert sum(passage in (t or "") for t in left.values()) == 1
    assert left[30].split() == texts[30] and left[17] == ""


def test_quality_counts(spark, rows):
    more = [(1, "a b\na b\n c# | d\n\na b", "en", None, 0), (2, "p q r s t u p q r s t v w x y", "en", None, 0)]
    got = {r.doc_id: r for r in quality.text_measures(spark.createDataFrame(rows + more, COLUMNS)).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols, got[1].n_dup_lines) == (9, 10, 2, 2)
    assert got[2].n_repeat_words == 10 and got[10].n_words == 0


def test_safe_cutoff_needs_evidence(spark):
    assert quality.binomial_tail(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality.binomial_tail(2, 10, 0.3) == pytest.approx(0.3827827864)
    few, many = ([(i, "en" if n < 99 else "fr", i % 10 > 0, 0.5 * (i % 10 == 0)) for i in range(n)] for n in (40, 2000))
    table = spark.createDataFrame(few + many, "i long, lang string, good boolean, symbol_share double").withColumns(
        {m: F.lit(0.0) for m in quality.MEASURES[1:]})
    got = {r.lang: r.max_symbol_share for r in quality.safe_cutoffs(table, "lang", F.col("good")).collect()}
    assert got["en"] is None and got["fr"] == 0.4


def test_mix_meets_targets(spark, rows):
    sizes = mixing.document_sizes(spark.createDataFrame(rows, COLUMNS))
    targets = mixing.source_targets(sizes)
    held = {r.doc_id: r for r in sizes.collect()}
    taken = {}
    for r in mixing.mixed(sizes, targets).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    for t in targets.collect():
        own = [i for i, r in held.items() if r.source == t.source]
        assert abs(sum(taken.get(i, 0) for i in own) - t.target) <= max(held[i].size for i in own) / 2 + 0.5
    assert all(n in (held[i].size, 2 * held[i].size) for i, n in taken.items())


def test_mixed_documents_are_whole(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    texts, got = {i: t for i, t, *_ in rows}, mixing.mix_documents(spark, docs, "").collect()
    assert got and all(r.text == texts[r.doc_id] for r in got)
    assert len({(r.doc_id, r["pass"]) for r in got}) == len(got) > len({r.doc_id for r in got})


def test_shard_quotas_are_exact():
    blocks = np.array([700, 30, 0, 5])
    drawn = [mixing.shard_quotas(blocks, 13, s, 3) for s in range(13)]
    assert (sum(many for _, many in drawn) == blocks).all()
    for k in range(4):
        places = [p for first, many in drawn for p in range(first[k], first[k] + many[k])]
        assert sorted(places) == list(range(blocks[k]))


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(900, 16))
    data[500:530] = data[40]
    vectors = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    got = neighbours.nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = [len(set(np.argsort(-(data @ data[q]))[:21]) & set(v)) / 20 for q, v in found.items() if not 500 <= q < 530 and q != 40]
    assert len(found) == 45 and np.mean(hits) >= 0.9
    same = [i for i in range(500, 530)]
    if data[40] @ data[40] >= max(data[:500] @ data[40]):
        assert found[40] == same[:20]


def test_neighbours_are_found_with_few_comparisons():
    rng = np.random.default_rng(8)
    data = rng.normal(size=(8000, 64))
    data /= np.sqrt((data**2).sum(axis=1))[:, None]
    ids = np.arange(8000)
    index = neighbours.CollisionIndex(ids, data, 1.0)
    found = [set(near.tolist()) for near, _ in index.search(data[:200], ids[:200], 20)]
    nearest = [set(np.argsort(-(data @ data[q]))[1:21].tolist()) for q in range(200)]
    assert np.mean([len(a & b) / 20 for a, b in zip(found, nearest)]) >= 0.9
    assert index.compared < 200 * 8000 / 5


@pytest.mark.parametrize("many", [15, 900])
def test_neighbours_beside_one_very_long_vector(spark, many):
    data = np.random.default_rng(6).normal(size=(many, 16))
    data[7] *= 40
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: [i for i in np.argsort(-(data @ data[q])).tolist() if i != q][:20] for q in range(0, many, 20)}


def test_licence_notices(spark):
    texts = ["x y Released under the MIT License. z", "licensed under CC BY-NC 4.0", "under the bridge we met", None,
             "This work is licensed under the new GNU General Public License, version 3."]
    got = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(0, "MIT"), (1, "CC-BY-NC-4.0"), (4, "GPL-3.0")}
    assert next(r for r in got if r.doc_id == 0).notice == "Released under the MIT License."


def test_many_equal_licence_notices(spark):
    text = "This work is licensed under the GNU General Public License, version 3. And so on. " * 20
    got = licences.licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.licence for r in got] == ["GPL-3.0"] * 20


def test_licence_texts_headers_and_wordings(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.")
    texts = [("MIT", "Licensed under the MIT License"), ("GPL-3.0", gnu.format("")), ("AGPL-3.0", gnu.format("Affero ")),
             ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
             (None, "Licensed under the Foo License"), *licence_texts.TEXTS]
    docs = spark.createDataFrame([(i, f"Copyright 2020 A. Author\n\n{t}\n\nand more") for i, (_, t) in enumerate(texts)],
                                 "doc_id long, text string")
    got = licences.licence_notices(docs).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, name) for i, (name, _) in enumerate(texts) if name]
    assert all(r.notice == texts[r.doc_id][1] for r in got if r.doc_id > 4)


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div><article><h1>A &amp; B</h1>"
            "<p>one <b>t</b>wo<br>three<p>text {}</p><script>x</script></article><section id=comments>no</section><footer>f</footer>")
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [(8, None, None), (9, "", "")]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"A & B\n\none two three\n\ntext {i}" for i in range(8)]
    assert got[8] == got[9] == ""


def test_main_text_keeps_what_pages_share(spark):
    """Made-up pages without a named article: a shared heading and repeated labels stay."""
    lines = "".join(f"<p><b>Note:</b> line {{0}} {k}</p>" for k in range(6))
    page = f"<body><div><h2>Weekly letter</h2><div>{lines}</div></div>"
    fixed = f"<table><tr><td>{'All rights reserved. ' * 40}</table>"
    pages = [(0, "http://one.example/x", page.format(0))] + [
        (i, "http://many.example/x", page.format(i) + fixed) for i in range(1, 10)]
    got = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: "\n\n".join(["Weekly letter", *(f"Note: line {i} {k}" for k in range(6))]) for i in range(10)}


def test_toxicity_chain_on_unseen_texts(spark):
    """Made-up insults mark the toxic texts."""
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 30) + (["zzbad"] if i % 4 == 0 else [])), int(i % 4 == 0), int(i % 7 == 0)) for i in range(600)]
    docs = toxicity.with_words(spark.createDataFrame(rows, "doc_id long, text string, toxic int, other int"))
    known = docs.where("doc_id < 400")
    assert toxicity.telling_words(known, ["toxic"])[0] == "zzbad"
    from pyspark.ml.feature import CountVectorizerModel
    counter = CountVectorizerModel.from_vocabulary(["zzbad"], inputCol="words", outputCol="features")
    chain = toxicity.fit_chain(counter.transform(known), ["other", "toxic"])
    got = toxicity.scored(counter.transform(docs.where("doc_id >= 400")), chain)
    assert got.where("is_toxic <> (toxic = 1)").isEmpty()
