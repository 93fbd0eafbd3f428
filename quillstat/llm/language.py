"""Language of documents by cross-parsing against labelled texts.

A text is cut, from its start on, into the longest phrases that occur in the labelled texts of
a language. The fewer phrases it takes, the closer the text is to the language. Texts are
parsed by a suffix automaton per language: a walk from its root can follow exactly the
substrings of the labelled texts. Long texts are parsed in stretches, thousands side by side.

A phrase costs the bits that point at a place in the labelled texts, so that a language with
more of them has no advantage. The cheapest language wins, and ``score`` is its share when
the costs are taken as code lengths.

The automata are built from a sample of at most ``SAMPLE`` texts per language, with
``SAMPLE_CHARS`` characters of each: this is what the accuracy needs, whatever the number of
documents. All texts are classified whole.

Edge cases: a null text or one without letters is ``und`` with score 0, and so is every text if
no language is labelled. Equal costs go to the first language in code point order. Null labels
and labelled texts without letters teach nothing. Repeated rows are rows like any other. Other
columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.llm.stored import table
from quillstat.llm.words import slices, text_bytes

SAMPLE = 200
SAMPLE_CHARS = 600  # from a random place on
STRETCH = 512       # bytes parsed from one start on
UNKNOWN = "und"

_SPACE, _BREAK = 32, 10  # between words; between labelled texts
#: Every ASCII character but a letter becomes a space; the bytes of all others stay.
_PLAIN = np.array([c if c >= 128 or chr(c).isalpha() else _SPACE for c in range(256)], np.uint8)


def plain_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' letters with single spaces between words, and where each text starts."""
    data, offsets = text_bytes(column)
    data, before = _PLAIN[data], np.full(len(data), _SPACE, np.uint8)
    before[1:] = data[:-1]
    before[offsets[offsets < len(data)]] = _SPACE
    keep = (data != _SPACE) | (before != _SPACE)
    return data[keep], np.r_[0, np.cumsum(keep)][offsets]


@dataclass
class Phrases:
    """The suffix automaton of a language's labelled texts.

    A move leads from a state (0 is the root) by a code, which stands for a byte, to another.
    """

    language: str
    size: int           # bytes of the labelled texts
    codes: np.ndarray   # code of each byte; 0 stands for those that no labelled text has
    moves: np.ndarray   # state * number of codes + code
    to: np.ndarray

    @classmethod
    def of(cls, language: str, texts: bytes) -> Phrases:
        used = np.unique(np.frombuffer(texts, np.uint8))
        codes = np.zeros(256, np.int64)
        codes[used] = np.arange(1, len(used) + 1)
        moves, link, length, last = [{}], [-1], [0], 0
        for code in codes[np.frombuffer(texts, np.uint8)].tolist():
            new = len(moves)
            moves.append({}), link.append(0), length.append(length[last] + 1)
            state, last = last, new
            while state >= 0 and code not in moves[state]:
                moves[state][code] = new
                state = link[state]
            if state < 0:
                continue
            known = moves[state][code]
            if length[known] > length[state] + 1:  # only its shorter substrings end here too
                copy = len(moves)
                moves.append(dict(moves[known])), link.append(link[known]), length.append(length[state] + 1)
                link[known] = copy
                while state >= 0 and moves[state].get(code) == known:
                    moves[state][code] = copy
                    state = link[state]
                known = copy
            link[new] = known
        many = len(used) + 1
        pairs = [(state * many + code, to) for state, row in enumerate(moves) for code, to in row.items()]
        return cls(language, len(texts), codes, *np.array(pairs, np.int64).reshape(-1, 2).T)

    def steps(self) -> np.ndarray:
        """Where each state and code lead, as 2 * state, plus 1 where a new phrase starts."""
        many = int(self.codes.max()) + 1
        out = np.zeros((int(self.to.max(initial=0)) + 1, many), np.int32)
        root = self.moves < many
        out[0, self.moves[root]] = 2 * self.to[root]
        out[:] = out[0] + 1
        out.reshape(-1)[self.moves[~root]] = 2 * self.to[~root]
        return out

    def count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Phrases in each stretch of ``data``; stretches must come longest first."""
        steps, codes = self.steps(), self.codes[data]
        flat, many = steps.reshape(-1), steps.shape[1]
        state, found = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        left = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))  # stretches that reach a place
        for k, n in enumerate(left.tolist()):
            step = flat[state[:n] * many + codes[starts[:n] + k]]
            found[:n] += step & 1
            state[:n] = step >> 1
        return found


def learned(docs: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text") -> list[Phrases]:
    """An automaton per language, from a random sample of the given texts."""
    random = F.xxhash64(F.lit(5), key)
    start = F.pmod(random, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    texts = docs.where(F.col(language).isNotNull() & _has_letter(text)).select(
        F.col(language).cast("string").alias("language"), random.alias("random"),
        F.lower(F.substring(F.col(text), start, F.lit(SAMPLE_CHARS))).alias("text"))
    chosen = F.row_number().over(Window.partitionBy("language").orderBy("random", "text")) <= SAMPLE
    sample = texts.withColumn("chosen", chosen).where("chosen")

    def build(rows: pa.Table) -> pa.Table:
        data, at = plain_bytes(rows.sort_by([("random", "ascending"), ("text", "ascending")])["text"])
        joined = bytes([_BREAK]).join(data[a:b].tobytes() for a, b in zip(at[:-1], at[1:]))
        phrases = Phrases.of(rows["language"][0].as_py(), joined)
        return pa.table({"language": [phrases.language], "size": [phrases.size], **{
            c: [getattr(phrases, c).tobytes()] for c in ("codes", "moves", "to")}})

    rows = sample.groupBy("language").applyInArrow(
        build, "language string, size long, codes binary, moves binary, to binary").collect()
    return [Phrases(r.language, r.size, *(np.frombuffer(b, np.int64) for b in (r.codes, r.moves, r.to)))
            for r in sorted(rows, key=lambda r: r.language) if r.size]


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identified(docs: DataFrame, languages: list[Phrases], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every document: ``key``, ``lang_pred``, ``score``."""
    names = np.array([*(p.language for p in languages), UNKNOWN], object)

    def parse(batches):
        for batch in slices(batches, text):
            data, at = plain_bytes(batch.column(text))
            many = -(-np.diff(at) // STRETCH)
            owner = np.repeat(np.arange(len(many)), many)
            starts = at[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many))
            sizes = np.minimum(at[owner + 1] - starts, STRETCH)
            order = np.argsort(-sizes, kind="stable")
            bits = np.zeros((len(languages), len(many)))
            for k, phrases in enumerate(languages):
                found = phrases.count(data, starts[order], sizes[order])
                bits[k] = np.bincount(owner[order], found, len(many)) * np.log2(phrases.size + 1)
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & (len(languages) > 0)
            best, score = np.full(len(many), len(languages)), np.zeros(len(many))
            if languages:
                best = np.where(known, bits.argmin(axis=0), best)
                score = np.where(known, 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(names[best], pa.string()), pa.array(score)],
                [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.when(_has_letter(text), F.lower(text)).alias(text), _has_letter(text).alias(
        "has_letter")).mapInArrow(parse, f"`{key}` {kind}, lang_pred string, score double")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by id, that no language is learned from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    docs = table(spark, folder, "documents")
    return identified(docs, learned(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
