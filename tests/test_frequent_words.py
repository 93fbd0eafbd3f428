"""The most frequent words from a summary equal those of a full count."""

import pytest

from quillstat.operators.text import most_frequent_words, word_counts


@pytest.mark.parametrize("k, tracked", [(3, 2000), (3, 100_000), (40, 100_000), (3, 100)])
def test_frequent_words_equal_full_count(spark, k, tracked):
    # word i occurs about 3000 / i times, beside rare words and equal counts
    lines = [" ".join(f"w{i}" for i in range(1, 60) if n % i == 0) + f"  rare{n}" for n in range(3000)]
    df = spark.createDataFrame([(x,) for x in [*lines, "", None]], "line string").repartition(5)

    def best(counts):
        return sorted(((-r.n, r.word) for r in counts.collect()))[:k]

    assert best(most_frequent_words(df, k, tracked=tracked)) == best(word_counts(df))


def test_no_lines(spark):
    assert most_frequent_words(spark.createDataFrame([], "line string"), 2).count() == 0
