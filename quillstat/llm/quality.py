"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Fixed base rules drop very short and very repetitive texts. The further cutoffs, one per
measure and stratum, are learned from labelled documents: a cutoff is taken only when an
exact binomial test shows that it rejects at most a stated share of good documents.
Cutoffs of one measure are tested from the laxest on and testing stops at the first that
fails, which needs no correction; the level is divided among measures and strata
(Bonferroni), so the guarantee holds for all cutoffs together.

Edge cases: a null or empty text has no words, fails the base rules and is rejected. A
stratum without enough labelled documents gets no cutoffs, so only the base rules hold
there. Null strata form one stratum. Repeated labels count once each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.stored import settled, table
from quillstat.llm.words import SPACE, grams, mix, slices, words_of

MEASURES = ("symbol_share", "dup_line_share", "upper_share")
#: Candidate cutoffs of every measure, laxest first: a document above one is rejected.
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)
MAX_FALSE_REJECTION = 0.05
LEVEL = 0.05

MEASURED = 1 << 21  # bytes of text measured at a time, one text at least

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
_CHARACTER = np.ones(256, np.int64)  # bytes that begin a character
_CHARACTER[128:192] = 0
_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_upper")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeat_words(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> np.ndarray:
    """Words per text that lie in a window of ``size`` words found twice in that text."""
    runs = grams(hashes, size)
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(runs):
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        own = text[:len(runs)] == text[size - 1:]
        at = np.flatnonzero(own)
        key = mix(runs[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        found = at[twice]
        covered += np.bincount(found, minlength=len(covered))
        covered -= np.bincount(found + size, minlength=len(covered))[:len(covered)]
    return _sums(np.cumsum(covered)[:-1] > 0, bounds)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those among them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, MEASURED):
            words = words_of(batch.column(text))
            data, at = words.data, words.offsets
            raw = data.tobytes()
            lines = np.array([_lines(raw[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64)
            counts = [
                words.counts, _sums(np.where(SPACE[data], 0, _CHARACTER[data]), at),
                _sums(_SYMBOL[data], at), lines[:, 1],
                _repeat_words(words.hashes(), words.bounds), lines[:, 0],
                _sums(_UPPER[data], at)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *(pa.array(c, pa.int64()) for c in counts)],
                [key, *_COUNTS])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, " + ", ".join(
        f"{c} long" for c in _COUNTS)
    return docs.select(key, text).mapInArrow(measure, schema)


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def with_shares(measures: DataFrame) -> DataFrame:
    """Add the measures that cutoffs apply to, each growing with worse quality."""
    return measures.withColumns({
        "symbol_share": _share("n_symbols", "word_chars"),
        "dup_line_share": _share("n_dup_lines", "n_lines"),
        "upper_share": _share("n_upper", "word_chars")})


def binomial_tail(found: int, of: int, share: float) -> float:
    """Exact probability of at most ``found`` successes in ``of`` trials of chance ``share``."""
    if found >= of:
        return 1.0
    k = np.arange(found + 1, dtype=np.float64)
    steps = np.log((of - k[:-1]) / (k[:-1] + 1)) + math.log(share / (1 - share))
    logs = of * math.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def safe_cutoffs(labelled: DataFrame, stratum: str, good: Column,
                 max_false_rejection: float = MAX_FALSE_REJECTION,
                 level: float = LEVEL) -> DataFrame:
    """The most useful safe cutoff per stratum and measure, one row per stratum.

    ``labelled`` holds the measures, the stratum and what ``good`` needs. Only counts per
    stratum, measure and cutoff are gathered; each group of the test step is one stratum's
    fixed set of counts. Of the safe cutoffs, the one that rejects the most bad documents
    less good ones is taken, the laxest of equals, if those are ten times as many. The share of false rejections is split evenly over the measures, so that all cutoffs of
    a stratum together keep to ``max_false_rejection``.
    """
    share = max_false_rejection / len(MEASURES)
    counts = labelled.groupBy(stratum).agg(
        F.count_if(good).alias("good"),
        *(F.count_if((F.col(m) > c) & side).alias(f"{name}_{m}_{k}")
          for m in MEASURES for k, c in enumerate(CUTOFFS)
          for name, side in (("good", good), ("bad", ~good))))
    strata = counts.count()

    def cutoff(row: dict, measure: str) -> float | None:
        best, gain = None, 0
        for k, c in enumerate(CUTOFFS):
            good_lost, bad_lost = row[f"good_{measure}_{k}"], row[f"bad_{measure}_{k}"]
            if binomial_tail(good_lost, row["good"], share) > level / len(MEASURES) / strata:
                break
            if bad_lost - good_lost > gain and bad_lost >= 10 * good_lost:
                best, gain = c, bad_lost - good_lost
        return best

    def choose(batches):
        for rows in batches:
            for m in MEASURES:
                rows[f"max_{m}"] = [cutoff(r, m) for r in rows.to_dict("records")]
            yield rows[[stratum, *(f"max_{m}" for m in MEASURES)]]

    kind = labelled.schema[stratum].dataType.simpleString()
    return counts.mapInPandas(
        choose, f"`{stratum}` {kind}, " + ", ".join(f"max_{m} double" for m in MEASURES))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict per document: ``base_failed``, and ``kept`` under the cutoffs.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored).
    """
    measures = settled(text_measures(docs).join(
        docs.select("doc_id", F.col(stratum).alias("stratum")), "doc_id"))
    rated = with_shares(measures).withColumn(
        "base_failed",
        (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    marks = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    cutoffs = safe_cutoffs(rated.where(~F.col("base_failed")).join(marks, "doc_id"),
                           "stratum", F.col("quality") == 1)
    limits = cutoffs.withColumnRenamed("stratum", "of_stratum")
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return (rated.join(limits, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
            .withColumn("kept", ~F.col("base_failed") & within))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return judged(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *(f"max_{m}" for m in MEASURES))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep, unchanged."""
    verdicts = judged(docs, table(spark, folder, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(
        docs.columns)
