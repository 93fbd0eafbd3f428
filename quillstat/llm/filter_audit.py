"""What each filter adds to a chain of filters, in every order they can run in.

1. One pass over the texts tells which filters a document fails. Repeats of a text fail the
   last filter; they are all documents but the first of each distinct text, so only the first
   ones are looked for, and no group of copies is ever gathered.
2. Document ids are cut into ranges. A range holds, for every part of the corpus, one sorted
   list of failing ids per filter. Unions and differences of the lists are merged by galloping:
   the ids of the shorter list are searched in the longer one.
3. Only the sizes leave a range. Their sums give the figures of all orders.

Edge cases: a null text is an empty text, a null part the part ''. Documents without an id
can't be listed and are left out; an id that comes twice counts once in each part, and fails
what any of its rows fails. Null labels say nothing. Without documents there are no rows.
Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.llm.stored import settled, table
from quillstat.llm.words import mix, slices, words_of

#: In the order of their bits: few words, few distinct words, many capitals, symbols, repeats.
FILTERS = "ABCDE"
REPEATS = len(FILTERS) - 1
GOOD, TOXIC = 5, 6   # bits of labelled documents
FIRST = 7            # bit of the first document of a text
RANGE = 1 << 14      # ids in a range

LEAST_WORDS = 50
LEAST_DISTINCT = 65  # % of the words
MOST_CAPITALS = 5    # % of the characters

_SYMBOL, _CAPITAL, _CHARACTER = np.zeros((3, 256), np.int64)
_SYMBOL[[ord(c) for c in "#$%&*|"]] = 1
_CAPITAL[65:91] = 1
_CHARACTER[np.r_[:128, 192:256]] = 1  # bytes that begin a character


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values)]
    return total[bounds[1:]] - total[bounds[:-1]]


def failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Per document its part, the bits of the filters it fails by itself, and a digest of its text."""

    def check(batches):
        for batch in slices(batches, text):
            words = words_of(batch.column(text))
            data, at, many = words.data, words.offsets, words.counts
            owner = np.repeat(np.arange(len(many)), many)
            own = np.unique(mix(words.hashes() + mix(owner.astype(np.uint64))), return_index=True)[1]
            distinct = np.bincount(owner[own], minlength=len(many))
            bits = sum(failed.astype(np.int32) << bit for bit, failed in enumerate((
                many < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * many,
                100 * _sums(_CAPITAL[data], at) > MOST_CAPITALS * _sums(_CHARACTER[data], at),
                _sums(_SYMBOL[data], at) > 0)))
            digests = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.fill_null(batch.column("part"), ""), pa.array(bits, pa.int32()),
                 pa.array(digests, pa.binary())], ["id", "part", "bits", "digest"])

    return docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(part).cast("string").alias("part"), F.col(text).alias(text)
    ).mapInArrow(check, "id long, part string, bits int, digest binary")


def missing(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The ids of one sorted list that another doesn't hold."""
    if len(ids) > len(among):  # gallop through the longer list
        at = np.searchsorted(ids, among)
        hit = at[(at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == among)] if len(ids) else at
        left = np.ones(len(ids), bool)
        left[hit] = False
        return ids[left]
    at = np.searchsorted(among, ids)
    return ids[(at == len(among)) | (among[np.minimum(at, len(among) - 1)] != ids)] if len(among) else ids


def union(lists: list[np.ndarray]) -> np.ndarray:
    """The sorted union of sorted lists, merged from the longest on."""
    out, *others = sorted(lists, key=len, reverse=True)
    for ids in others:
        new = missing(ids, out)
        out = np.insert(out, np.searchsorted(out, new), new)
    return out


def list_sizes(total: np.ndarray, failing: list[np.ndarray], good: np.ndarray,
               toxic: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Sizes for every filter and every set of filters that can have run before it.

    Each row has the filter, the bits of the earlier ones, and the numbers of documents: all,
    failing, removed here, removed so far, and those removed here that are good and toxic.
    """
    none, before = total[:0], {}
    for bits in range(1 << len(failing)):
        before[bits] = union([none, *(ids for k, ids in enumerate(failing) if bits >> k & 1)])
    for k, ids in enumerate(failing):
        for bits, gone in before.items():
            if not bits >> k & 1:
                here = missing(ids, gone)
                yield (k, bits, len(total), len(ids), len(here), len(gone) + len(here),
                       len(here) - len(missing(here, good)), len(here) - len(missing(here, toxic)))


_SIZES = ("filter", "before", "total", "failing", "removed", "gone", "good_lost", "toxic_lost")


def _range_sizes(rows: pa.Table) -> pa.Table:
    """Sizes of all lists of one range of ids, per part."""
    ids, bits = rows["id"].to_numpy(), rows["bits"].to_numpy()
    good, toxic, first = (np.unique(ids[bits == 1 << bit]) for bit in (GOOD, TOXIC, FIRST))
    out = []
    parts = rows["part"].combine_chunks().dictionary_encode()
    number = parts.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    order = np.argsort(number, kind="stable")
    edges = np.searchsorted(number[order], np.arange(len(parts.dictionary) + 1))
    for name, a, b in zip(parts.dictionary.to_pylist(), edges[:-1], edges[1:]):
        own, fails = ids[order[a:b]], bits[order[a:b]]
        total = np.unique(own)
        failing = [np.unique(own[fails >> k & 1 == 1]) for k in range(REPEATS)]
        out += [(name, *sizes) for sizes in list_sizes(total, [*failing, missing(total, first)], good, toxic)]
    return pa.table([pa.array(c, pa.string() if k == 0 else pa.int64())
                     for k, c in enumerate(zip(*out) if out else [()] * 9)], ["part", *_SIZES])


def audited(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
            part: str = "source") -> DataFrame:
    """Effect of every filter at every step of every order, per part of the corpus.

    ``labels`` holds ``key``, ``quality`` and ``toxic``. A row is a ``part``, an order and a
    ``step`` in it.
    """
    spark = docs.sparkSession
    found = settled(failures(docs, key, text, part))
    first = found.groupBy("digest").agg(F.min("id").alias("id"))
    none = F.lit(None).cast("string").alias("part")
    marks = [labels.where((F.col(mark) == 1) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), none, F.lit(1 << bit).alias("bits"))
        for mark, bit in (("quality", GOOD), ("toxic", TOXIC))]
    rows = found.select("id", "part", "bits").unionByName(
        first.select("id", none, F.lit(1 << FIRST).alias("bits"))).unionByName(marks[0]).unionByName(marks[1])
    sizes = rows.groupBy(F.floor(F.col("id") / RANGE).alias("range")).applyInArrow(
        _range_sizes, "part string, " + ", ".join(f"{c} long" for c in _SIZES))
    sums = sizes.groupBy("part", "filter", "before").agg(*(F.sum(c).alias(c) for c in _SIZES[2:]))
    steps = spark.createDataFrame(
        [("".join(order), step + 1, FILTERS.index(order[step]), sum(1 << FILTERS.index(f) for f in order[:step]))
         for order in permutations(FILTERS) for step in range(len(FILTERS))],
        "filter_order string, step int, filter long, before long")
    of_filter = Window.partitionBy("part", "filter")
    # a filter removes least when all others have run: what it alone catches
    with_unique = sums.withColumn("unique_fails", F.min("removed").over(of_filter))
    return with_unique.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("total") - F.col("gone")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of the five filters on all documents, by source."""
    return audited(table(spark, folder, "documents"), table(spark, folder, "labels"))
