"""Number of unigram pieces of each text, without building the segmentation.

An Aho-Corasick automaton lists all vocabulary matches; a pass over the end positions keeps
the best score and its number of pieces. Among equal scores the longest last piece wins, as
in the tokenizer. A character without a piece of its own counts as its bytes and scores ten
below the lowest piece.

Scores are summed within a word. The tokenizer sums them over the text in single precision,
so that in very long texts its rounding can break near-ties another way. Edge cases: a null
text has a null count, an empty one 0.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quillstat.llm.pieces import Cache, Vocabulary, default_model, parts
from quillstat.llm.stored import table
from quillstat.llm.words import slices

UNKNOWN_PENALTY = 10.0


def counter(vocabulary: Vocabulary):
    """A function that counts the pieces of one part of a text."""
    matches = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        matches.add_word(piece, (len(piece), score))
    matches.make_automaton()
    unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
    none = float("-inf")

    def count(word: str) -> int:
        best, pieces = [0.0] + [none] * len(word), [0] * (len(word) + 1)
        done = 0  # ends up to here are settled

        def settle(upto: int) -> None:
            for end in range(done + 1, upto + 1):
                if not single[end] and best[end - 1] + unknown > best[end]:
                    best[end] = best[end - 1] + unknown
                    pieces[end] = pieces[end - 1] + len(word[end - 1].encode())

        single = [False] * (len(word) + 1)
        for last, (length, score) in matches.iter(word):
            if last > done:
                settle(last)
                done = last
            start, end = last + 1 - length, last + 1
            single[end] |= length == 1
            if best[start] + score > best[end]:
                best[end], pieces[end] = best[start] + score, pieces[start] + 1
        settle(len(word))
        return pieces[-1]

    return count


def counted(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces per row: ``key``, ``n_tokens``."""
    vocabulary = Vocabulary.load(model)

    def run(batches):
        found = Cache(counter(vocabulary)).__getitem__
        for batch in slices(batches, text):
            counts = [None if body is None else sum(map(found, parts(" " + body))) if body else 0
                      for body in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts, pa.int64())], [key, "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return counted(table(spark, folder, "documents"), default_model())
