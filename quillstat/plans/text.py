"""Jobs over story bodies: lines, word statistics, word counts and term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators import text as T
from quillstat.operators.ranking import top_k
from quillstat.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.body_lines(read_table(spark, tables_dir, "work_texts"))


def body_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored body split into its physical lines."""
    return _lines(spark, tables_dir)


def text_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide word and line statistics of all bodies, in one row."""
    return T.word_stats(_lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word across all bodies."""
    return T.word_counts(_lines(spark, tables_dir))


def most_common_words(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    counts = T.most_frequent_words(_lines(spark, tables_dir), k)
    return top_k(counts, k, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def least_common_words(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` least frequent words, ties by word."""
    counts = T.word_counts(_lines(spark, tables_dir))
    return top_k(counts, k, [F.asc("n"), F.asc("word")]).select("rank", "word", "n")


def body_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary term counts per work, stop words removed."""
    return T.term_counts(read_table(spark, tables_dir, "work_texts"))


def sample_body_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.003,
                      seed: int = 42) -> DataFrame:
    """A seeded 0.3% sample of body lines, as the classifier input is sampled."""
    return T.sample_lines(_lines(spark, tables_dir), fraction, seed)
