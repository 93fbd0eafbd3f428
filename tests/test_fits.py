"""Fits against NumPy's least squares, and rules of the text and table helpers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.models.regress import fit_forest, regression_metrics
from quillstat.operators.stats import ks_pvalue, ols, smooth_trend
from quillstat.operators.text import body_lines, sample_lines
from quillstat.plans.common import save_table


def test_spline_is_least_squares_on_skewed_values(spark):
    rng = np.random.default_rng(3)
    x = np.exp(rng.normal(4, 1.5, 600))
    y = 3 * np.sqrt(x) + rng.normal(size=600)
    df = spark.createDataFrame([*zip(x.tolist(), y.tolist())], "x double, y double")
    got = smooth_trend(df, "x", "y", points=5).collect()
    inner = (np.quantile(x, np.arange(1, 11) / 11) - x.min()) / np.ptp(x)
    # the same curves from truncated powers, made orthogonal before solving
    power = lambda u: np.column_stack([u**k for k in range(4)] + [np.maximum(u - k, 0)**3 for k in inner])
    q, r = np.linalg.qr(power((x - x.min()) / np.ptp(x)))
    expected = power(np.linspace(0, 1, 5)) @ np.linalg.solve(r, q.T @ y)
    assert np.allclose([p.fitted for p in got], expected, rtol=1e-5)


def test_ols_with_features_of_very_different_size(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 0.3, 200), rng.normal(0, 30_000, 200)
    y = 2 + 5 * a + 1e-4 * b + rng.normal(size=200)
    df = spark.createDataFrame([*zip(a.tolist(), b.tolist(), y.tolist())], "a double, b double, y double")
    got = {r.term: r for r in ols(df, "y", ["a", "b"]).collect()}
    design = np.column_stack([np.ones(200), a, b])
    beta, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / 197)
    for term, estimate, error in zip(["(Intercept)", "a", "b"], beta, errors):
        assert got[term].estimate == pytest.approx(estimate) and got[term].std_error == pytest.approx(error)


def test_ks_pvalue_of_tiny_and_large_statistics():
    assert ks_pvalue(0.00001, 1_000_000) == 1.0
    assert ks_pvalue(0.1358, 100) == pytest.approx(0.05, abs=0.001)


def test_only_a_return_before_a_cut_is_dropped(spark):
    df = spark.createDataFrame([(1, "a\r\nb\r\r\nc\r")], "work_id long, body string")
    assert [r.line for r in body_lines(df).orderBy("line_no").collect()] == ["a", "b\r", "c\r"]


def test_copies_of_a_line_are_drawn_apart(spark):
    lines = spark.range(2000).select(F.lit(1).alias("work_id"), F.lit(1).alias("line_no"), F.lit("x").alias("line"))
    assert 850 < sample_lines(lines, 0.5, 1).count() < 1150


def test_saved_tables_keep_earlier_results(spark):
    first = save_table(spark, spark.range(3), "kept")
    second = save_table(spark, spark.range(5), "kept")
    assert (first.count(), second.count()) == (3, 5)


def test_forest_finds_a_planted_signal(spark):
    rng = np.random.default_rng(6)
    rows = [(str(i), float(v), float(w), 10 * float(v > 0)) for i, (v, w) in enumerate(rng.normal(size=(400, 2)))]
    df = spark.createDataFrame(rows, "author string, a double, b double, y double")
    fitted = fit_forest(df, "y", ["a", "b"], "author")
    error = regression_metrics(fitted.transform(df.withColumn("split", F.lit("train"))), "y").first()
    assert error.mse < 5
