"""Importance resampling of documents towards a target distribution.

1. Words and pairs of neighbouring words fall into ``BUCKETS`` buckets. A bucket gains what
   it is more frequent by in the target texts than in the documents. The gains are one array
   of fixed size, which every task holds; a document's weight is its mean gain.
2. A Gumbel draw, keyed by seed and document, is added to each weight: the documents with the
   highest sums are a sample without replacement in proportion to the exponential weights.
3. The place where the draw ends is found by quickselect over the whole table: random rows
   serve as pivots, all rows are counted as before, at or after each pivot, and only the
   stretch between two pivots that holds the end is looked at again. Only the winners are
   sorted and ranked.

Edge cases: null, empty and blank texts have no features and weight 0. Without target texts
or without documents the formula holds with counts of 0. Equal sums go to the smaller id. A
null id counts as empty text in the draw and comes before all others. Repeated rows are rows
like any other; where the draw ends among equal ones, some of them are taken. Other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.stored import settled, table
from quillstat.operators.ranking import global_positions

BUCKETS = 10_000
LEAST_WORDS = 20  # shorter documents are never drawn
PERCENT = 25      # of the others are drawn
SEED = 7
PIVOTS = 24       # rows that part the table in one pass
PIECE = 1 << 20   # bytes of a text taken apart at a time

#: Letters A-Z in lower case, and a space for every other ASCII character but digits and a-z.
_WORD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the words and word pairs of a whole text, piece by piece."""
    clean, at, before = (text or "").encode().translate(_WORD), 0, None
    while at < len(clean):
        end = clean.find(b" ", at + PIECE) % (len(clean) + 1)  # a word stays in one piece
        words = clean[at:end].split()
        if words:
            ones = list(map(crc32, words))
            first = [*([] if before is None else [before]), *ones[:-1]]
            second = words[len(words) - len(first):]
            pairs = map(crc32, second, map(crc32, [b" "] * len(first), first))
            yield np.array([*ones, *pairs], np.int64) % BUCKETS
            before = ones[-1]
        at = end


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Features in each bucket over all texts; one row per task and bucket is shuffled."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch.column(text):
                for found in feature_buckets(body.as_py()):
                    total += np.bincount(found, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    out[[r.bucket for r in rows]] = [r.n for r in rows]
    return out


def bucket_gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target to ours, rounded down."""
    s, t = ours.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _draw(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel draw keyed by the seed and the document, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def scored(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text",
           seed: int = SEED) -> DataFrame:
    """Features, weight and score of every document: ``key, n_features, weight, score``."""

    def weigh(batches):
        for batch in batches:
            found, total = np.zeros((2, batch.num_rows), np.int64)
            for k, body in enumerate(batch.column(text)):
                for buckets in feature_buckets(body.as_py()):
                    found[k] += len(buckets)
                    total[k] += gains[buckets].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(found), pa.array(total // np.maximum(found, 1))],
                [key, "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(weigh, f"`{key}` {kind}, n_features long, weight long")
            .withColumn("score", F.col("weight") + _draw(key, seed)))


def kth(rows: DataFrame, order: list[str], k: int, seed: int = SEED) -> tuple | None:
    """The values of ``order`` in row number ``k``, from 1, of ``rows`` sorted by them.

    Nulls come first; None if there are fewer rows. Every pass counts all rows of the current
    stretch against random pivots and keeps the stretch that holds the row, so about one in
    ``PIVOTS`` rows is left after it.
    """
    place, stretch, turn = F.struct(*order), rows.select(*order), 0

    def at(values: tuple) -> Column:
        return F.struct(*(F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(order, values)))

    while True:
        drawn = stretch.orderBy(F.xxhash64(F.lit(seed + turn), *order)).limit(PIVOTS)
        pivots = [tuple(r) for r in drawn.distinct().orderBy(*order).collect()]
        if not pivots:
            return None
        counts = stretch.agg(*(F.count_if(c).alias(f"{side}{i}") for i, p in enumerate(pivots) for side, c in (
            ("before", place < at(p)), ("upto", place <= at(p))))).first()
        below = sum(k > upto for upto in counts[1::2])  # pivots that come before the row
        if below < len(pivots) and k > counts[2 * below]:
            return pivots[below]
        if below < len(pivots):
            stretch = stretch.where(place < at(pivots[below]))
        if below:
            stretch, k = stretch.where(place > at(pivots[below - 1])), k - counts[2 * below - 1]
        turn += 1


def resampled(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
              percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score every document towards the texts of ``target`` and draw ``percent`` % of the long ones.

    Returned are ``key``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3... from the
    highest score on, and null for documents that are not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    rows = settled(scored(docs, gains, key, text, seed).withColumn("down", -F.col("score")))
    long = F.col("n_features") >= 2 * LEAST_WORDS - 1
    k, order = rows.where(long).count() * percent // 100, ["down", key]
    last = kth(rows.where(long), order, k, seed) if k else None
    shown = [key, "n_features", "weight", "score"]
    if last is None:
        return rows.select(*shown, F.lit(None).cast("long").alias("rank"))
    won = long & (F.struct(*order) <= F.struct(*(
        F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(order, last))))
    ranked = global_positions(rows.where(won), [F.col(c) for c in order])
    return ranked.select(*shown, F.when(F.col("pos") < k, F.col("pos") + 1).alias("rank")).unionByName(
        rows.where(~won).select(*shown, F.lit(None).cast("long").alias("rank")))


def document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their weight towards the benchmark texts, and the rank of those drawn."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
