"""Word and line statistics of story bodies, term counts and line sampling.

A *line* is a piece of a body cut at ``\\n`` (a ``\\r`` before the cut is
dropped). A *word* is a piece of a line cut at every single space, keeping
empty pieces, case and punctuation, so an empty line is one word of length 0.

Per-line figures need no explode: a line with s spaces has s + 1 words whose
lengths add up to ``length(line) - s``. Only the word-count table explodes
words, and it is aggregated map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def body_lines(texts: DataFrame, body: str = "body") -> DataFrame:
    """One row per physical line: work_id, 1-based line_no and the untrimmed line."""
    pieces = F.split(F.col(body), "\r?\n", -1)
    return (texts.select("work_id", F.posexplode(pieces).alias("pos", "line"))
            .select("work_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def _spaces(line):
    return F.length(line) - F.length(F.regexp_replace(line, " ", ""))


def word_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines, words, mean word length, mean words per line, most and fewest words per line."""
    sp = _spaces(F.col(line))
    per = lines.select((sp + 1).alias("w"), (F.length(F.col(line)) - sp).alias("chars"))
    return per.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("w").cast("bigint").alias("n_words"),
        (F.sum("chars") / F.sum("w")).alias("mean_word_length"),
        (F.sum("w") / F.count(F.lit(1))).alias("mean_words_per_line"),
        F.max("w").cast("bigint").alias("max_words_line"),
        F.min("w").cast("bigint").alias("min_words_line"))


def story_measures(body: str) -> list[Column]:
    """The line and word figures of :func:`word_stats` for a single body."""
    lines = F.split(F.col(body), "\r?\n", -1)
    words = F.transform(lines, lambda line: _spaces(line) + 1)
    total = F.aggregate(words, F.lit(0), lambda s, w: s + w)
    letters = F.aggregate(lines, F.lit(0), lambda s, line: s + F.length(line) - _spaces(line))
    return [F.size(lines).alias("n_lines"), total.alias("n_words"), (letters / total).alias("mean_word_length"),
            (total / F.size(lines)).alias("mean_words_per_line"), F.array_max(words).alias("max_words_line")]


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct word (exact text; the empty word included)."""
    return (lines.select(F.explode(F.split(F.col(line), " ", -1)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def most_frequent_words(lines: DataFrame, k: int, line: str = "line", tracked: int = 100_000) -> DataFrame:
    """Exact counts of words that include the ``k`` most frequent ones and all ties with them.

    A mergeable summary of ``tracked`` words names candidates, and only these are counted and
    shuffled. A word that the summary leaves out occurs at most 7 / ``tracked`` of all times, or
    as often as the summary's last candidate. Where the k-th candidate isn't above that, all
    words are counted.
    """
    words = lines.select(F.explode(F.split(F.col(line), " ", -1)).alias("word"))
    asked = 2 * k + 100
    if asked > tracked // 10:
        return word_counts(lines, line)
    seen = words.agg(F.count("word").alias("n"), F.expr(f"approx_top_k(word, {asked}, {tracked})").alias("top")).first()
    top = seen["top"] or []
    counts = words.where(F.col("word").isin([r["item"] for r in top])).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    best = [r["n"] for r in counts.orderBy(F.desc("n")).limit(k).collect()]
    missed = max(7 * seen["n"] / tracked, top[-1]["count"] if len(top) == asked else 0)
    return counts if len(best) == k and best and best[-1] > missed else word_counts(lines, line)


def tokens(col: str = "body"):
    """Lower-cased text cut at every white-space character, empty pieces dropped."""
    return F.filter(F.split(F.lower(F.col(col)), r"\s+", -1), lambda t: t != "")


def default_stop_words() -> list:
    """The standard English stop-word list of Spark ML's ``StopWordsRemover``."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def document_terms(texts: DataFrame, stop_words=None) -> DataFrame:
    """One row per token of every distinct text row, stop words removed.

    Columns: work_id, _doc (a document number) and term. The stop-word test
    is an ``isin`` over a fixed list, which Spark evaluates as a hash-set lookup.
    """
    stop = default_stop_words() if stop_words is None else list(stop_words)
    docs = (texts.select("work_id", "tags", "summary", "publish_date", "body").distinct()
            .select("work_id", "body", F.monotonically_increasing_id().alias("_doc")))
    terms = docs.select("work_id", "_doc", F.explode(tokens("body")).alias("term"))
    return terms.where(~F.col("term").isin(stop)) if stop else terms


def vocabulary(terms: DataFrame, min_df: int = 5, size: int = 10000) -> DataFrame:
    """Terms in at least ``min_df`` documents; the ``size`` most frequent, ties by term.

    The limit is the vocabulary size itself; a take-ordered keeps only the
    top terms per task before the final merge.
    """
    per_doc = terms.groupBy("_doc", "term").agg(F.count(F.lit(1)).alias("c"))
    stats = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                        F.sum("c").alias("total"))
    return (stats.where(F.col("df") >= min_df)
            .orderBy(F.desc("total"), F.asc("term")).limit(size)
            .select("term", "total", "df"))


def term_counts(texts: DataFrame, stop_words=None, min_df: int = 5,
                size: int = 10000) -> DataFrame:
    """Counts of vocabulary terms per work over distinct text rows.

    The vocabulary holds at most ``size`` terms, so it is broadcast to the
    join with every work's tokens.
    """
    terms = document_terms(texts, stop_words)
    vocab = vocabulary(terms, min_df, size)
    return (terms.join(F.broadcast(vocab.select("term")), "term")
            .groupBy("work_id", "term").agg(F.count(F.lit(1)).alias("n")))


def uniform_hash(seed, *cols):
    """A reproducible uniform number in [0, 1) from ``seed`` and column values."""
    h = F.xxhash64(F.lit(str(seed)), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def sample_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each line independently with probability ``fraction`` (a seeded hash draw).

    The draw depends only on the seed, the line's identity and the number of its copy, not
    on partitioning, so the same seed and input give the same sample.
    """
    same = ["work_id", "line_no", "line"]
    numbered = lines.groupBy(*same).agg(F.count(F.lit(1)).alias("_copies")).select(
        *same, F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")).alias("_copy"))
    u = uniform_hash(f"sample:{seed}", *map(F.col, same), F.col("_copy"))
    return numbered.where(u < fraction).select(lines.columns)
