"""Hand-computed cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.functions import calendar_week, chapter_count, combine_tags, count_value, parse_date_text
from quillstat.operators import authors as A
from quillstat.operators import stats as S
from quillstat.operators import text as T
from quillstat.operators.ranking import drop_leading, global_positions, ntile_profile


def test_count_and_chapter_text(spark):
    df = spark.createDataFrame([("1,234", "3/?"), ("", "3/10"), (None, "12"), ("1a", "x/1")],
                               "c string, ch string")
    got = df.select(count_value("c").alias("v"), chapter_count("ch").alias("n")).collect()
    assert [tuple(r) for r in got] == [(1234, 3), (0, 3), (0, 12), (None, None)]


def test_date_text_and_calendar_week(spark):
    df = spark.createDataFrame([("03 Apr 2023",), ("3 April 2023",), ("31 Feb 2023",),
                                ("2023-04-03",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    d = datetime.date(2023, 4, 3)
    assert got == [d, d, None, None, None, None]
    weeks = spark.createDataFrame([(datetime.date(2023, 1, 1),), (datetime.date(2023, 12, 31),)],
                                  "d date").select(calendar_week("d")).collect()
    assert [r[0] for r in weeks] == [1, 53]


def test_combine_tags_null_if_any_part_null(spark):
    df = spark.createDataFrame([("a", "b", None), ("a", "b", "c")], "x string, y string, z string")
    assert [r[0] for r in df.select(combine_tags("x", "y", "z")).collect()] == [None, "a,b,c"]


def test_cadence_example(spark):
    dates = ["2022-01-03", "2022-01-04", "2022-01-31", "2022-02-01", "2023-12-31"]
    works = spark.createDataFrame([("w", datetime.date.fromisoformat(d)) for d in dates],
                                  "author string, date_updated date")
    buckets = A.post_buckets(works)
    assert buckets.count() == 4
    by_buckets = A.author_cadence(buckets, "buckets").first()
    by_posts = A.author_cadence(buckets, "posts").first()
    assert (by_buckets.total_posts, by_buckets.avg_posts_year, by_buckets.avg_posts_month,
            by_buckets.avg_posts_week) == (5, 2.0, 1.25, 1.25)
    assert (by_posts.avg_posts_year, by_posts.avg_posts_month, by_posts.avg_posts_week) == \
        (2.5, 1.5, 1.5)


def test_popularity_and_log_popularity_example(spark):
    works = spark.createDataFrame([("a", 0), ("a", 10), ("a", 1000), ("z", 0)],
                                  "author string, num_hits bigint")
    pop = {r.author: r for r in A.author_popularity(works).collect()}
    assert pop["a"].med_rating == 10.0 and math.isclose(pop["a"].avg_rating, 1010 / 3)
    logs = {r.author: r for r in A.author_log_popularity(works).collect()}
    assert (logs["a"].min_log, logs["a"].max_log, logs["a"].med_log, logs["a"].avg_log,
            logs["a"].n_zero) == (1.0, 3.0, 2.0, 2.0, 1)
    assert logs["z"].min_log is None and logs["z"].n_zero == 1


def test_top_tags_ties_and_padding(spark):
    works = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)],
                                  "author string, work_id bigint")
    tags = spark.createDataFrame(
        [(1, "Zed, Alpha, Alpha"), (2, "Alpha, Beta"), (3, "Solo"), (4, None)],
        "work_id bigint, freeforms string")
    got = {r.author: (r.tag1, r.tag2, r.tag3) for r in A.author_top_tags(works, tags).collect()}
    assert got == {"a": ("Alpha", "Beta", "Zed"), "b": ("Solo", None, None),
                   "c": (None, None, None)}


def test_author_features_joins(spark):
    cad = spark.createDataFrame([("x", 1, 1.0, 1.0, 1.0), ("y", 1, 1.0, 1.0, 1.0),
                                 ("z", 1, 1.0, 1.0, 1.0)],
                                "author string, total_posts bigint, avg_posts_year double, "
                                "avg_posts_month double, avg_posts_week double")
    pop = spark.createDataFrame([("x", 0, 0, 0.0, 0.0), ("y", 5, 5, 5.0, 5.0),
                                 ("z", 5, 5, 5.0, 5.0)],
                                "author string, min_rating bigint, max_rating bigint, "
                                "med_rating double, avg_rating double")
    length = spark.createDataFrame([("x", 1, 1, 1.0, 1, 1, 1.0), ("y", 1, 1, 1.0, 1, 1, 1.0)],
                                   "author string, min_word_count bigint, max_word_count bigint, "
                                   "avg_word_count double, min_paragraph_count bigint, "
                                   "max_paragraph_count bigint, avg_paragraph_count double")
    tags = spark.createDataFrame([], "author string, tag1 string, tag2 string, tag3 string")
    out = A.author_features(cad, pop, length, tags).collect()
    # x has only zero hits, z has no text: both drop; y keeps null tags.
    assert [r.author for r in out] == ["y"] and out[0].tag1 is None
    assert math.isclose(out[0].log_avg_rating, math.log(5.0))


def test_ntile_sizes_and_order(spark):
    df = spark.createDataFrame([(f"k{i}", 1.0, float(i)) for i in range(8)],
                               "key string, v double, t double")
    tiles = ntile_profile(df, "v", 3, "t", "key").collect()
    assert [r.n_authors for r in tiles] == [3, 3, 2]
    assert [r.mean_avg_rating for r in tiles] == [1.0, 4.0, 6.5]


def test_global_positions_survive_repartitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v")).repartition(7)
    pos = global_positions(df, ["v"]).select("v", "pos").collect()
    assert sorted((r.pos, r.v) for r in pos) == [(i, i) for i in range(500)]


def test_drop_leading_removes_exactly_n_even_with_ties(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "c")]
    df = spark.createDataFrame(rows, "k bigint, s string")
    out = sorted(tuple(r) for r in drop_leading(df, "k", 2, ["k", "s"]).collect())
    assert out == [(1, "a"), (1, "a"), (2, "b")]


def test_quantiles_and_outlier_fences(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x bigint")
    q = {r.prob: r.value for r in S.quantiles(df, "x", (0.25, 0.5, 0.75)).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}
    kept = sorted(r.x for r in S.remove_outliers(df, "x").collect())
    assert kept == [1, 2, 3]


def test_histogram_counts_sum_and_constant_column(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("x"))
    h = S.histogram(df, "x", 30).collect()
    assert len(h) == 30 and sum(r.n for r in h) == 1000 and h[-1].n > 0
    const = S.histogram(spark.createDataFrame([(5,), (5,)], "x int"), "x", 30).collect()
    assert [(r.bin, r.n, r.density) for r in const] == [(1, 2, None)]


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 5.0), (3.0, 2.0, 4.0)],
                               "a double, b double, c double")
    r = {(x.a, x.b): x.r for x in S.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] == 1.0
    assert math.isclose(r[("a", "c")], np.corrcoef([1, 2, 3], [3, 5, 4])[0, 1])
    assert r[("a", "c")] == r[("c", "a")]


def test_ols_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 2))
    y = 1.5 + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
                               "f1 double, f2 double, y double")
    est = {r.term: r.estimate for r in S.ols(df, "y", ["f1", "f2"]).collect()}
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(60), x]), y, rcond=None)
    assert np.allclose([est["(Intercept)"], est["f1"], est["f2"]], coef)


def test_ks_statistic_matches_brute_force(spark):
    vals = [0.1, 0.5, 0.5, 1.2, -0.3, 2.0, 0.7]
    df = spark.createDataFrame([(v,) for v in vals], "y double")
    d = S.ks_normal(df, "y", 0.4, 0.8)
    xs = np.sort(vals)
    cdf = np.array([0.5 * (1 + math.erf((v - 0.4) / (0.8 * math.sqrt(2)))) for v in xs])
    n = len(xs)
    brute = max(max(abs((np.searchsorted(xs, v, "right")) / n - c),
                    abs(np.searchsorted(xs, v, "left") / n - c)) for v, c in zip(xs, cdf))
    assert math.isclose(d, brute, rel_tol=1e-12)


def test_smooth_trend_matches_numpy_spline_fit(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 100, 300)
    y = np.sin(x / 15) * 50 + rng.normal(size=300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    out = S.smooth_trend(df, "x", "y", knots=4, points=11).collect()
    knots = np.quantile(x, [j / 5 for j in range(1, 5)])

    def basis(v):
        return np.column_stack([np.ones_like(v), v, v ** 2, v ** 3] +
                               [np.where(v > k, (v - k) ** 3, 0.0) for k in knots])
    coef, *_ = np.linalg.lstsq(basis(x), y, rcond=None)
    grid = np.array([r.x for r in out])
    assert np.allclose([r.fitted for r in out], basis(grid) @ coef, atol=1e-4)


def test_word_statistics_example(spark):
    lines = spark.createDataFrame([("a  b ",), ("",)], "line string")
    s = T.word_stats(lines).first()
    assert (s.n_words, s.mean_word_length, s.mean_words_per_line, s.max_words_line,
            s.min_words_line) == (5, 0.4, 2.5, 4, 1)
    counts = {r.word: r.n for r in T.word_counts(lines).collect()}
    assert counts == {"a": 1, "b": 1, "": 3}


def test_body_lines_round_trip(spark):
    # Made-up bodies for the test, with blank lines and carriage returns.
    bodies = [(1, "one\r\ntwo\n\nthree"), (2, "single"), (2, "single")]
    texts = spark.createDataFrame(bodies, "work_id bigint, body string")
    lines = T.body_lines(texts).collect()
    assert len(lines) == 6
    first = [r.line for r in sorted(lines, key=lambda r: (r.work_id, r.line_no)) if r.work_id == 1]
    assert "\n".join(first) == "one\ntwo\n\nthree"


def test_sample_is_reproducible_and_near_fraction(spark):
    lines = spark.range(0, 20000).select(F.col("id").alias("work_id"),
                                         F.lit(1).alias("line_no"), F.lit("x").alias("line"))
    a = T.sample_lines(lines, 0.05, 7)
    b = T.sample_lines(lines.repartition(5), 0.05, 7)
    n = a.count()
    assert abs(n - 1000) <= 5 * math.sqrt(20000 * 0.05 * 0.95) + 1
    assert sorted(r.work_id for r in a.collect()) == sorted(r.work_id for r in b.collect())


@pytest.mark.parametrize("k,expected", [(1, [("the", 3)]), (2, [("the", 3), ("a", 2)])])
def test_top_words(spark, k, expected):
    from quillstat.operators.ranking import top_k
    counts = spark.createDataFrame([("the", 3), ("a", 2), ("b", 2), ("c", 1)], "word string, n bigint")
    top = top_k(counts, k, [F.desc("n"), F.asc("word")]).collect()
    assert [(r.word, r.n) for r in top] == expected and [r.rank for r in top] == list(range(1, k + 1))
