"""Passages of fifty or more words that occur more than once, by sparse suffix arrays.

Instead of every suffix only those are kept that start at content-selected positions: where
a ten-word gram has the smallest hash among 41 neighbouring grams. Every fifty-word passage
holds such a position, at the same place in each of its copies.

1. Positions whose gram occurs nowhere else are left out.
2. The remaining suffixes are sorted by their words, in batches and then over the whole
   table; neighbours are compared and the match is extended to the right and to the left.
   Within a run of matching neighbours each suffix is measured against the earliest one
   (smallest document id, then position), so exactly one copy of a passage stays unmarked.
3. The marked stretches of a document are merged.

Matches are followed 40 words to either side of a position; longer passages hold several
positions, whose stretches overlap. Edge cases: null, empty and short texts hold no passage;
passages repeated within one document count; where one word is repeated over and over, every
fortieth position is kept. Document ids must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.shared_keys import PACKED, buckets_for, found_elsewhere, packed
from quillstat.llm.stored import settled, table, unused
from quillstat.llm.words import Words, grams, slices, words_of

PASSAGE = 50
GRAM = 10
SIDE = PASSAGE - GRAM  # words followed on either side of a gram

_SUFFIX = "gram long, right binary, left binary, doc_id long, at int, upto int, from_id long, from_at int"
_NONE = np.uint64(2**64 - 1)


def selected(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Content-selected word positions and the hashes of the grams there."""
    runs = grams(hashes, GRAM)
    if not len(runs):
        return np.zeros(0, np.int64), runs
    text = np.repeat(np.arange(len(words.bounds) - 1), words.counts)
    runs = np.where(text[:len(runs)] == text[GRAM - 1:], runs, _NONE)
    width = SIDE + 1
    lows, span = np.concatenate([runs, np.full(width, _NONE)]), 1
    while span < width:  # smallest of ever longer windows
        step = min(span, width - span)
        lows = np.minimum(lows[:-step], lows[step:])
        span += step
    tops, span = np.concatenate([np.zeros(width - 1, np.uint64), lows[:len(runs)]]), 1
    while span < width:  # largest of the windows that hold a position
        step = min(span, width - span)
        tops = np.maximum(tops[:-step], tops[step:])
        span += step
    place = np.arange(len(runs))
    begun = np.maximum.accumulate(np.where(np.r_[True, runs[1:] != runs[:-1]], place, 0))
    fresh = (place - begun) % SIDE == 0
    at = np.flatnonzero((tops[:len(runs)] == runs) & (runs != _NONE) & fresh)
    return at, runs[at]


def _common_positions(docs: DataFrame, text_bytes: int) -> DataFrame:
    """Selected positions whose gram occurs again: ``doc_id``, ``places``."""
    buckets = buckets_for(text_bytes // 100)

    def send(batches):
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            at, keys = selected(words, words.hashes())
            if len(at):
                text = np.searchsorted(words.bounds, at, "right") - 1
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                yield from packed(keys, ids[text], (at - words.bounds[text]).astype(np.int32),
                                  buckets)

    return (found_elsewhere(docs.mapInArrow(send, PACKED)).groupBy("unit")
            .agg(F.flatten(F.collect_list("places")).alias("places"))
            .withColumnRenamed("unit", "doc_id"))


def _suffixes(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Gram, words to the right and words to the left (nearest first) at each place."""
    words = words_of(batch.column("text"))
    hashes = words.hashes()
    places = batch.column("places")
    many = np.diff(places.offsets.to_numpy())
    text = np.repeat(np.arange(len(many)), many)
    at = places.flatten().to_numpy().astype(np.int64)
    here = at + words.bounds[text]
    short = np.concatenate([(hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), [0]])
    beside = np.arange(SIDE)
    right, left = here[:, None] + GRAM + beside, here[:, None] - 1 - beside
    right = np.where(right < words.bounds[text + 1][:, None], right, len(hashes))
    left = np.where(left >= words.bounds[text][:, None], left, len(hashes))
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    return {"gram": grams(hashes, GRAM)[here].view(np.int64), "right": short[right],
            "left": short[left], "doc_id": ids[text], "at": at}


def _reach(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two rows of word hashes share; 0 marks the text's end."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _matches(s: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare sorted suffixes: marked rows, their stretch and its earlier copy; each run's
    earliest row."""
    n = len(s["gram"])
    later = np.empty(n, np.int64)  # place of each row in document order
    later[np.lexsort((s["at"], s["doc_id"]))] = np.arange(n)

    def compare(x, y):
        same = s["gram"][x] == s["gram"][y]
        right, left = _reach(s["right"][x], s["right"][y]), _reach(s["left"][x], s["left"][y])
        return same & (left + GRAM + right >= PASSAGE), left, right

    near, left, right = compare(np.arange(1, n), np.arange(n - 1))
    starts = np.flatnonzero(np.r_[True, ~near])
    run = np.cumsum(np.r_[True, ~near]) - 1
    order = np.lexsort((later, run))
    lead = order[starts][run]
    rows = np.flatnonzero(lead != np.arange(n))
    hit, of_left, of_right = compare(rows, lead[rows])
    found = [(rows[hit], lead[rows][hit], of_left[hit], of_right[hit])]
    up, down = np.arange(1, n)[near], np.arange(n - 1)[near]  # neighbours: later against earlier
    swap = later[up] < later[down]
    found.append((np.where(swap, down, up), np.where(swap, up, down), left[near], right[near]))
    marked, source, left, right = (np.concatenate(c) for c in zip(*found))
    return marked, source, left, right, np.unique(lead)


def _rows(s: dict[str, np.ndarray], keep: np.ndarray) -> pa.RecordBatch:
    """Suffixes that go on to the next comparison."""
    empty = pa.nulls(len(keep), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(s["gram"][keep]),
         *(pa.array([r.tobytes() for r in s[c][keep].astype(">u4")], pa.binary())
           for c in ("right", "left")),
         pa.array(s["doc_id"][keep]), pa.array(s["at"][keep], pa.int32()), empty,
         pa.nulls(len(keep), pa.int64()), empty], _names())


def _marks(s: dict[str, np.ndarray], marked, source, left, right) -> pa.RecordBatch:
    """Stretches found to repeat an earlier one; spread by document, as they have no gram."""
    at, none = s["at"][marked], pa.nulls(len(marked), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(s["doc_id"][marked]), none, none, pa.array(s["doc_id"][marked]),
         pa.array(at - left, pa.int32()), pa.array(at + GRAM + right, pa.int32()),
         pa.array(s["doc_id"][source]), pa.array(s["at"][source] - left, pa.int32())], _names())


def _names() -> list[str]:
    return [c.split()[0] for c in _SUFFIX.split(", ")]


def _sorted(s: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    right = np.ascontiguousarray(s["right"].astype(">u4")).view(f"V{4 * SIDE}").ravel()
    order = np.argsort(right, kind="stable")
    order = order[np.argsort(s["gram"][order], kind="stable")]
    return {k: v[order] for k, v in s.items()}


def _within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes of each batch; only the earliest of a run is sent on."""
    for batch in slices(batches, "text"):
        s = _sorted(_suffixes(batch))
        if len(s["gram"]):
            *found, leads = _matches(s)
            yield _rows(s, leads)
            if len(found[0]):
                yield _marks(s, *found)


def _over_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes across batches, holding one run's earliest row and the last."""
    held = None
    for batch in batches:
        known = batch.column("right").is_null().to_numpy(zero_copy_only=False)
        if known.any():
            yield batch.filter(pa.array(known))
        rows = batch.filter(pa.array(~known))
        if not rows.num_rows:
            continue
        s = {c: rows.column(c).to_numpy(zero_copy_only=False) for c in ("gram", "doc_id", "at")}
        for c in ("right", "left"):
            s[c] = np.frombuffer(b"".join(rows.column(c).to_pylist()), ">u4").reshape(-1, SIDE)
        if held is not None:
            s = {c: np.concatenate([held[c], s[c]]) for c in s}
        *found, leads = _matches(s)
        if len(found[0]):
            yield _marks(s, *found)
        last = len(s["gram"]) - 1
        group = np.flatnonzero(s["gram"][leads] == s["gram"][last])
        ends = leads[group[np.lexsort((s["at"][leads[group]], s["doc_id"][leads[group]]))[:1]]]
        held = {c: v[np.unique(np.r_[ends, last])] for c, v in s.items()}


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of words that repeat an earlier passage, merged where they overlap.

    ``doc_id``, ``first_word`` and ``end_word`` (counted from 0, end excluded), and the
    document and word where an earlier copy of the stretch's beginning stands.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = (docs.join(_common_positions(docs, size), "doc_id").mapInArrow(_within_batches, _SUFFIX)
             .repartition("gram").sortWithinPartitions("gram", "right", "doc_id", "at")
             .mapInArrow(_over_all, _SUFFIX))
    merged = F.aggregate(
        F.array_sort(F.collect_list(F.struct("at", "upto", "from_id", "from_at"))),
        F.expr("cast(array() as array<struct<at:int,upto:int,from_id:bigint,from_at:int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["at"] <= F.element_at(done, -1)["upto"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["at"].alias("at"),
                F.greatest(F.element_at(done, -1)["upto"], s["upto"]).alias("upto"),
                F.element_at(done, -1)["from_id"].alias("from_id"),
                F.element_at(done, -1)["from_at"].alias("from_at"))))
        ).otherwise(F.concat(done, F.array(s))))
    return (found.groupBy("doc_id").agg(merged.alias("spans"))
            .select("doc_id", F.inline("spans"))
            .select("doc_id", F.col("at").alias("first_word"), F.col("upto").alias("end_word"),
                    F.col("from_id").alias("copy_of_doc_id"),
                    F.col("from_at").alias("copy_of_word")))


def without_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the stretches in ``spans`` cut out of their texts.

    White space after a cut stretch goes with it. Other columns stay, but for ``n_chars``,
    which follows the new text where it exists; their names don't matter.
    """
    name = unused(docs, "cuts")
    cuts = spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("first_word", "end_word"))).alias(name))

    def cut(texts, cuts):
        out = []
        for text, parts in zip(texts, cuts):
            if parts is not None and text is not None:
                words = words_of(pa.array([text]))
                data, at, kept = words.data.tobytes(), 0, []
                edges = np.r_[words.starts, len(data)]
                for a, b in ((p["first_word"], p["end_word"]) for p in parts):
                    kept.append(data[at:edges[a]])
                    at = edges[b]
                text = b"".join([*kept, data[at:]]).decode()
            out.append(text)
        return out

    fields = [c for c in docs.columns if c not in ("text", "n_chars")]

    def apply(batches):
        for batch in batches:
            rows = pa.array(cut(batch.column("text").to_pylist(), batch.column(name).to_pylist()),
                            pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in fields), rows], [*fields, "text"])

    joined = docs.join(cuts, "doc_id", "left")
    whole = joined.where(F.col(name).isNull()).select(docs.columns)
    schema = docs.select(*fields, "text").schema
    changed = joined.where(F.col(name).isNotNull()).mapInArrow(apply, schema)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(changed.select(docs.columns))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(table(spark, folder, "documents"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each repeated passage left in one place only."""
    return without_passages(docs, settled(repeated_passages(docs)))
