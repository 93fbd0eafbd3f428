"""Segmentation against the tokenizer library, and exact round trips."""

import os

import numpy as np
import pytest
import sentencepiece

from quillstat.llm import encoding, token_counts
from quillstat.llm.pieces import Vocabulary, default_model, parts

TEXTS = ["the thinking of international notes", "  two  blanks\n\n and a tab\tend ", " ", "<s> <0x41> </s>",
         "naïve 😀 日本語 text", "x" * 300, "a\r\nb\x00c", "repeated words repeated words"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_model())


def test_no_dropout_equals_library(vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for text in TEXTS:
        own = [i for part in parts(" " + text) for i in encoding.segment(part, vocabulary)]
        assert own == library.encode(text)


def test_merging_side_by_side_equals_one_by_one(vocabulary):
    words = {w for t in TEXTS for w in parts(" " + t)} | {
        " internationalisation", "rerere", "é1é2", " a", "a", " ", "\n", "aaaaaaaa", "😀", " x日", "ab" * 30}
    words |= {w[:k] for w in (" counterrevolutionaries", " misunderstandings,") for k in range(1, len(w))}
    merges = encoding.Merges.of(vocabulary)
    cuts, words = encoding.Cuts(vocabulary, merges), sorted(words) * 20
    for dropout in (0, 0.1, 0.3, 0.9, 1):
        keys = np.random.default_rng(3).integers(0, 2**63, len(words)).astype(np.uint64)
        ids, sizes = cuts.of(words, keys, dropout)
        own = [encoding.segment(w, vocabulary, encoding.skips(int(k), dropout) if dropout else ())
               for w, k in zip(words, keys)]
        assert sizes.tolist() == list(map(len, own)) and ids.tolist() == sum(own, [])


def test_every_occurrence_is_cut_anew(spark, vocabulary):
    text = " ".join(["international"] * 2000)
    docs = spark.createDataFrame([("a", 0, text), ("a", 1, text), ("b", 0, text)], "name string, pass int, text string")
    rows = encoding.encoded(docs, default_model(), key="name", copy="pass").collect()
    assert len({tuple(r.ids) for r in rows}) == 3
    whole = encoding.segment(" international", vocabulary)
    texts = Vocabulary.load(default_model()).texts
    for r in rows:
        words = b"".join(b"|" * texts[i].startswith(b" ") + texts[i] + b"," for i in r.ids).split(b"|")[1:]
        assert len(set(words)) > 8
        met = encoding.segment_all([" international"], [()], vocabulary, encoding.Merges.of(vocabulary))[2][0]
        uncut = words.count(b"".join(texts[i] + b"," for i in whole)) / len(words)
        assert uncut >= 0.9**met - 0.05


def test_round_trip_and_variety(spark):
    rows = [(i, t) for i, t in enumerate([*TEXTS, "", None, "▁ mark"] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = encoding.encoded(docs, default_model(), dropout=0.2)
    back = {r.doc_id: r for r in encoding.decoded(ids, default_model()).collect()}
    assert {k: r.text for k, r in back.items()} == dict(rows)
    assert len({tuple(back[i].ids) for i in range(0, len(rows), 11)}) > 1
    assert encoding.encoded(docs, default_model(), dropout=0.2).exceptAll(ids).isEmpty()


def test_counts_are_best_segmentations(vocabulary):
    count = token_counts.counter(vocabulary)
    lowest = min(vocabulary.scores.values()) - 10

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(found[a][0] + vocabulary.scores[word[a:end]], -a, found[a][1] + 1)
                       for a in range(end) if word[a:end] in vocabulary.scores]
            if word[end - 1] not in vocabulary.scores:
                options.append((found[-1][0] + lowest, 1 - end, found[-1][1] + len(word[end - 1].encode())))
            top = max(options)
            found.append((top[0], top[2]))
        return found[-1][1]

    for word in [" international", " the", "thinking", " naïve", "日本", " 😀x", "xqzzt,"]:
        assert count(word) == best(word)


def test_count_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "the")], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.counted(docs, default_model()).collect()}
    assert got[1] is None and got[2] == 0 and got[3] > 0 and os.environ["TOKENIZER_DIR"]
