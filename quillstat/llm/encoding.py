"""SentencePiece ids with seeded merge dropout, and the texts back from ids.

Byte-pair merges of a word are taken from an agenda, best score first and then leftmost. Each
merge that comes up is skipped at the dropout rate, by draws of its own: they are keyed by the
seed, the document, its copy, the word's place in the text and the skips so far. So every
occurrence of a word is cut anew, another seed gives another segmentation, and a rerun gives
the same. Without dropout the ids are the library's own.

How a word is cut depends only on which of its merges are skipped. ``Cuts`` keeps the outcome
per word and skips, never per draw, so common outcomes are merged once.

Edge cases: a null text has null ids, an empty one none. Characters outside the vocabulary
become byte pieces. Every text, of any length, decodes to itself.
"""

from __future__ import annotations

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quillstat.llm.pieces import Vocabulary, default_model, parts
from quillstat.llm.stored import python_batches, table, written
from quillstat.llm.words import mix, slices

DROPOUT = 0.1
SEED = 29

WIDTHS = (8, 12, 20, 40)  # longest words merged side by side
ROWS = 1 << 14            # words merged at a time
ENCODED = 1 << 20         # bytes of text encoded at a time, one text at least
DECODED = 1 << 20         # ids decoded at a time
KEPT = 300_000            # cuts kept for further texts

_NEVER = 1 << 40  # more merges than any word has
_PLACE, _DRAW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def gaps(keys: np.ndarray, draw, dropout: float) -> np.ndarray:
    """Merges made before the next skip, for keyed occurrences with ``draw`` skips so far.

    Skipping every merge at the dropout rate leaves geometric gaps between the skips.
    """
    if not dropout:
        return np.full(np.broadcast(keys, draw).shape, _NEVER)
    bits = mix(keys + (np.atleast_1d(draw).astype(np.uint64) + np.uint64(1)) * _DRAW)
    even = ((bits >> np.uint64(11)).astype(np.float64) + 1) / 2**53  # above 0, up to 1
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(even) / np.log1p(-dropout), _NEVER).astype(np.int64)


def skips(key: int, dropout: float) -> Iterator[int]:
    """Numbers of the merges that one occurrence of a word skips, counted from 0."""
    at = -1
    for first in count(0, 256):
        for gap in gaps(np.uint64([key]), np.arange(first, first + 256), dropout).tolist():
            at += gap + 1
            yield at


@dataclass
class Merges:
    """Which two symbols make which piece, for merging many words side by side.

    A symbol is a piece's number; ``len(rank) - 1`` stands for any character that is no piece.
    """

    pairs: np.ndarray    # left symbol * number of symbols + right symbol, sorted
    made: np.ndarray     # the piece that each pair makes
    rank: np.ndarray     # order of the pieces by score, from 1; equal scores are equal
    symbols: np.ndarray  # symbol of each code point

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Merges:
        ids, none = vocabulary.ids, max(vocabulary.ids.values()) + 1
        pairs = {ids[w[:k]] * (none + 1) + ids[w[k:]]: piece for w, piece in ids.items()
                 for k in range(1, len(w)) if w[:k] in ids and w[k:] in ids}
        keys = np.array(sorted(pairs), np.int64)
        rank = np.zeros(none + 1, np.int32)
        rank[[ids[w] for w in vocabulary.scores]] = 1 + np.unique(
            list(vocabulary.scores.values()), return_inverse=True)[1]
        symbols = np.full(0x110000, none, np.int32)
        for w, piece in ids.items():
            if len(w) == 1:
                symbols[ord(w)] = piece
        return cls(keys, np.array([pairs[k] for k in keys.tolist()], np.int32), rank, symbols)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make, or the symbol for none."""
        none = len(self.rank) - 1
        pair = left.astype(np.int64) * (none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.made[at], none)


def _merged_all(chars: np.ndarray, merges: Merges, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge one word per row, the best pair of every row at a time.

    ``chars`` holds symbols, and -1 after a word's end; ``skipped`` the numbers of the merges
    to skip, and -1 for none. Returned are the pieces at the places where they start, with -1
    elsewhere, and how many merges came up.
    """
    n, width = chars.shape
    none = len(merges.rank) - 1
    symbols = np.full((n, width + 2), -1, np.int32)  # an edge on both sides
    symbols[:, 1:-1] = chars
    width += 2
    flat = symbols.reshape(-1)
    after = np.tile(np.arange(1, width + 1, dtype=np.int32), n)
    before = after - 2
    pieces = np.full(flat.shape, none, np.int32)  # made by the symbol here and the next one
    both = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
    pieces[both] = merges.joined(flat[both], flat[both + 1])
    agenda, rows = merges.rank[pieces].reshape(n, width), np.arange(n) * width
    met, step = np.zeros(n, np.int64), -1
    while len(rows):
        step += 1
        at = agenda.argmax(axis=1)  # the leftmost of the best
        going = agenda[np.arange(len(rows)), at] > 0
        if not going.all():
            met[rows[~going] // width] = step
            agenda, skipped, rows, at = agenda[going], skipped[going], rows[going], at[going]
        line, here = np.arange(len(rows)), rows + at
        piece = pieces[here]
        agenda[line, at] = 0
        if skipped.shape[1]:
            kept = (skipped != step).all(axis=1)
            line, here, at, piece = line[kept], here[kept], at[kept], piece[kept]
        start, gone = here - at, after[here]
        flat[here], flat[start + gone] = piece, -1
        agenda[line, gone] = 0
        right, left = after[start + gone], before[here]
        after[here], before[start + right] = right, at
        for a, b in ((at, right), (left, at)):
            one, two = flat[start + a], flat[start + b]
            new = np.where((one >= 0) & (two >= 0), merges.joined(one, two), none)
            pieces[start + a] = new
            agenda[line, a] = merges.rank[new]
    return symbols[:, 1:-1], met


def _merged(word: str, vocabulary: Vocabulary, skipped: Iterable[int]) -> tuple[list[str], int]:
    """Merge one word of any length, and count the merges that came up; the agenda is a heap."""
    score, n, met, skipped = vocabulary.scores.get, len(word), 0, iter(skipped)
    skip = next(skipped, -1)
    symbols, after, before = list(word), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = [(-s, i, word[i:i + 2]) for i in range(n - 1)
              if (s := score(word[i:i + 2])) is not None]
    heapq.heapify(agenda)
    while agenda:
        _, i, pair = heapq.heappop(agenda)
        j = after[i]
        if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
            continue  # one of the two has been merged since
        met += 1
        if met - 1 == skip:
            skip = next(skipped, -1)
            continue
        symbols[i], symbols[j], after[i] = pair, "", after[j]
        if after[i] < n:
            before[after[i]] = i
        for left, right in ((i, after[i]), (before[i], i)):
            if left >= 0 and right < n:
                new = symbols[left] + symbols[right]
                if (s := score(new)) is not None:
                    heapq.heappush(agenda, (-s, left, new))
    return [s for s in symbols if s], met


def _segment(word: str, vocabulary: Vocabulary, skipped: Iterable[int]) -> tuple[list[int], int]:
    ids, out = vocabulary.ids, []
    symbols, met = _merged(word, vocabulary, skipped)
    for symbol in symbols:
        if symbol in ids:
            out.append(ids[symbol])
        else:
            out += [vocabulary.byte_ids[b] for b in symbol.encode()]
    return out, met


def segment(word: str, vocabulary: Vocabulary, skipped: Iterable[int] = ()) -> list[int]:
    """Ids of one part of a text; ``skipped`` numbers the merges to skip, in order."""
    return _segment(word, vocabulary, skipped)[0]


def segment_all(words: list[str], skipped: list[tuple[int, ...]], vocabulary: Vocabulary,
                merges: Merges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of many parts of texts, end to end, with their numbers of ids and of merges met.

    Words of similar length are merged side by side; words with characters that are no
    pieces, and very long ones, one by one. Both ways give the same ids.
    """
    out, met = [b""] * len(words), np.zeros(len(words), np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    alone, low = [], 0
    for width in WIDTHS:
        high = int(np.searchsorted(sizes[order], width, "right"))
        for first in range(low, high, ROWS):
            at = order[first:min(first + ROWS, high)]
            some = at.tolist()
            inside = np.arange(width) < sizes[at, None]
            chars = np.full(inside.shape, -1, np.int32)
            chars[inside] = merges.symbols[np.frombuffer(
                "".join([words[k] for k in some]).encode("utf-32-le"), np.uint32)]
            plain = (chars != len(merges.rank) - 1).all(axis=1)
            alone += compress(some, ~plain)
            own = [skipped[k] for k in compress(some, plain)]
            many = np.fromiter(map(len, own), np.int64, len(own))
            skip = np.full((len(own), many.max(initial=0)), -1)
            skip[np.arange(skip.shape[1]) < many[:, None]] = list(chain.from_iterable(own))
            found, met[at[plain]] = _merged_all(chars[plain], merges, skip)
            ends = (4 * np.cumsum((found >= 0).sum(axis=1))).tolist()
            raw = found[found >= 0].tobytes()
            for k, a, b in zip(compress(some, plain), [0, *ends], ends):
                out[k] = raw[a:b]
        low = high
    for k in chain(alone, order[low:].tolist()):
        ids, met[k] = _segment(words[k], vocabulary, skipped[k])
        out[k] = array("i", ids).tobytes()
    return np.frombuffer(b"".join(out), np.int32), np.fromiter(map(len, out), np.int64, len(out)) // 4, met


class Cuts:
    """Ways to cut words, by the merges that are skipped.

    A cut is a word with the numbers of its skipped merges. Skipping one more merge leads to
    another cut, which is worked out when an occurrence first needs it.
    """

    def __init__(self, vocabulary: Vocabulary, merges: Merges):
        self.vocabulary, self.merges = vocabulary, merges
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)  # of words
        self.whole = np.zeros(0, np.int64)  # by word number the cut without skips, or -1
        self.further: dict[int, int] = {}  # the cut that a further skip leads to
        self.words: list[str] = []
        self.skipped: list[tuple[int, ...]] = []
        self.ids = np.zeros(0, np.int32)
        self.starts, self.sizes, self.met = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, words: list[str], skipped: list[tuple[int, ...]]) -> range:
        """Work out new cuts and number them."""
        ids, sizes, met = segment_all(words, skipped, self.vocabulary, self.merges)
        first = len(self.words)
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
        self.ids, self.sizes, self.met = np.r_[self.ids, ids], np.r_[self.sizes, sizes], np.r_[self.met, met]
        self.words += words
        self.skipped += skipped
        return range(first, len(self.words))

    def of(self, words: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of keyed occurrences of words, end to end, and the number of ids of each."""
        if len(self.words) > KEPT:
            self.clear()
        before = len(self.numbers)
        number = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self.numbers), len(self.numbers) - before))[::-1]
        short = np.fromiter(map(len, new), np.int64, len(new)) <= WIDTHS[-1]
        whole = np.full(len(new), -1)
        some = list(compress(new, short))
        whole[short] = self.add(some, [()] * len(some))
        self.whole = np.r_[self.whole, whole]
        for word in compress(new, ~short):
            del self.numbers[word]
        cut = self.whole[number]
        long = np.flatnonzero(cut < 0)
        going, last, draw = np.flatnonzero(cut >= 0), np.full(len(words), -1), 0
        while dropout and len(going):
            skip = last[going] + 1 + gaps(keys[going], draw, dropout)
            hit = skip < self.met[cut[going]]
            going, skip = going[hit], skip[hit]
            # a word of up to 40 characters meets fewer than 128 merges
            steps, which = np.unique(cut[going] << 7 | skip, return_inverse=True)
            steps = steps.tolist()
            new = [k for k in steps if k not in self.further]
            self.further.update(zip(new, self.add(
                [self.words[k >> 7] for k in new], [(*self.skipped[k >> 7], k & 127) for k in new])))
            cut[going] = np.fromiter(map(self.further.__getitem__, steps), np.int64, len(steps))[which]
            last[going] = skip
            draw += 1
        # very long words hardly come again: each occurrence is merged by itself
        alone = [np.array(segment(words[k], self.vocabulary, skips(int(keys[k]), dropout) if dropout else ()), np.int32)
                 for k in long.tolist()]
        short, (starts, sizes) = cut >= 0, np.zeros((2, len(cut)), np.int64)
        starts[short], sizes[short] = self.starts[cut[short]], self.sizes[cut[short]]
        sizes[long] = list(map(len, alone))
        starts[long] = len(self.ids) + np.cumsum(sizes[long]) - sizes[long]
        ids = np.concatenate([self.ids, *alone])
        shift = starts - np.cumsum(sizes) + sizes
        return ids[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


def _encoder(model: str, dropout: float, key: str, text: str):
    """What turns batches of ``key``, ``text`` and ``drawn`` into batches of ``key`` and ``ids``."""
    vocabulary = Vocabulary.load(model)
    merges = Merges.of(vocabulary)

    def run(batches):
        cuts = Cuts(vocabulary, merges)
        for batch in slices(batches, text, ENCODED):
            cut = [parts(" " + body) if body else [] for body in batch.column(text).to_pylist()]
            many = np.fromiter(map(len, cut), np.int64, len(cut))
            ends = np.cumsum(many)
            place = np.arange(many.sum()) - np.repeat(ends - many, many)
            drawn = batch.column("drawn").to_numpy().view(np.uint64)
            keys = mix(np.repeat(drawn, many) + place.astype(np.uint64) * _PLACE)
            values, sizes = cuts.of(list(chain.from_iterable(cut)), keys, dropout)
            offsets = np.r_[0, np.cumsum(sizes)][np.r_[0, ends]]
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(values), mask=batch.column(text).is_null())
            yield pa.RecordBatch.from_arrays([batch.column(key), ids], [key, "ids"])
        pa.default_memory_pool().release_unused()  # the worker stays for later jobs

    return run


def _drawn(docs: DataFrame, key: str, text: str, seed: int, copy: str | None) -> DataFrame:
    """Keys and texts with what their draws are keyed by."""
    return docs.select(key, text, F.xxhash64(F.lit(seed), key, *([copy] if copy else [])).alias("drawn"))


def encoded(docs: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED,
            key: str = "doc_id", text: str = "text", copy: str | None = None) -> DataFrame:
    """Ids per row: ``key``, ``ids``. Rows of one key are cut apart by the column ``copy``."""
    kind = docs.schema[key].dataType.simpleString()
    return _drawn(docs, key, text, seed, copy).mapInArrow(
        _encoder(model, dropout, key, text), f"`{key}` {kind}, ids array<int>")


def _decoder(model: str, ids: str, text: str):
    """What adds the column ``text`` to batches with ids."""
    texts = Vocabulary.load(model).texts
    letters, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts)))
    starts = np.cumsum(sizes) - sizes

    def spelled(pieces: np.ndarray) -> bytes:
        """The bytes of some pieces, end to end."""
        size = sizes[pieces]
        shift = starts[pieces] - np.cumsum(size) + size
        return letters[np.repeat(shift, size) + np.arange(size.sum())].tobytes()

    def run(batches):
        for batch in batches:
            found = [None if not row.is_valid else b"".join(
                spelled(row.values[k:k + DECODED].to_numpy()) for k in range(0, len(row.values), DECODED)
            )[1:].decode() for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return run


def decoded(rows: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """All columns of ``rows`` and the text that its ids stand for."""
    return rows.mapInArrow(_decoder(model, ids, text), StructType([*rows.schema, StructField(text, StringType())]))


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document, and its text decoded from them, in one pass."""
    model = default_model()
    encode, decode = _encoder(model, DROPOUT, "doc_id", "text"), _decoder(model, "ids", "text")
    docs = _drawn(table(spark, folder, "documents"), "doc_id", "text", SEED, None)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: decode(encode(batches)), f"doc_id {kind}, ids array<int>, text string")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ids of the given documents; the passes of a repeated one are cut apart.

    Written at once, with few texts at a time between Spark and Python: batches of long texts
    would take more memory than the encoder itself.
    """
    with python_batches(spark, 1000):
        return written(encoded(docs, default_model(), copy="pass" if "pass" in docs.columns else None))
