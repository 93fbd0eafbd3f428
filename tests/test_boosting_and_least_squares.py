"""Boosted trees, least squares, exact quantiles and constant columns, against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.functions import count_problem, count_value
from quillstat.models import boosting
from quillstat.models.regress import regression_metrics
from quillstat.operators import stats
from quillstat.sources.tables import numeric_only


def plain_boost(x, y, depth, rate, reg, trees):
    """Boosted symmetric trees over single rows, one split tried at a time."""
    predicted = np.full(len(y), y.mean())
    for _ in range(trees):
        residual, leaf = y - predicted, np.zeros(len(y), int)
        for _ in range(depth):
            best = (-1, None)
            for f in range(x.shape[1]):
                for border in range(x.max() + 1):
                    new = 2 * leaf + (x[:, f] > border)
                    gain = sum(residual[new == k].sum() ** 2 / ((new == k).sum() + reg) for k in np.unique(new))
                    if gain > best[0] + 1e-9:
                        best = (gain, new)
            leaf = best[1]
        for k in np.unique(leaf):
            predicted[leaf == k] += rate * residual[leaf == k].sum() / ((leaf == k).sum() + reg)
    return predicted


def test_trees_from_cells_equal_trees_from_rows():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 4, (150, 2))
    y = 3.0 * (x[:, 0] > 1) * x[:, 1] + rng.normal(size=150)
    bins, cell = np.unique(x, axis=0, return_inverse=True)
    rows, sums = np.bincount(cell).astype(float), np.bincount(cell, y)
    got = boosting.boost(bins, np.tile(rows, (2, 1)), np.tile(sums, (2, 1)), 3, np.array([0.1, 0.5]), 2.0, 8)[0]
    for predicted, rate in zip(got, (0.1, 0.5)):
        assert np.allclose(predicted[cell], plain_boost(x, y, 3, rate, 2.0, 8))


def test_boosted_trees_find_a_planted_signal_and_reload(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(str(i), float(v), float(w), 10 * float(v > 0) + 5 * float(w > 1)) for i, (v, w) in enumerate(rng.normal(size=(600, 2)))]
    df = spark.createDataFrame(rows, "author string, a double, b double, y double")
    fitted = boosting.fit_boosted(df.where("a < 1.5"), "y", ["a", "b"], "author", trees=60)
    fitted.save(spark, str(tmp_path / "model"))
    again = boosting.BoostedTrees.load(spark, str(tmp_path / "model"))
    assert again.settings == fitted.settings and again.settings["rate"] == 0.04
    one, two = (m.transform(df.withColumn("split", F.lit("all"))) for m in (fitted, again))
    assert regression_metrics(one, "y").first().mse < 3
    assert one.select("author", "pred_rating").exceptAll(two.select("author", "pred_rating")).count() == 0
    odd = fitted.transform(spark.createDataFrame([(None, 1.0), (1e9, -1e9)], "a double, b double")).collect()
    assert odd[0].pred_rating is None and odd[1].pred_rating is not None


def test_quantiles_by_narrowing_equal_numpy(spark):
    rng = np.random.default_rng(2)
    columns = {"a": rng.lognormal(3, 4, 500), "b": rng.integers(-3, 3, 500) * 1.0, "c": -rng.random(500), "d": np.full(500, 7.0)}
    df = spark.createDataFrame([(*map(float, r), None) for r in zip(*columns.values())], "a double, b double, c double, d double, e double")
    df = df.unionByName(spark.createDataFrame([(None,) * 5], df.schema)).repartition(7)
    probs = (0.0, 0.1, 0.25, 0.5, 0.999, 1.0)
    got = stats.exact_quantiles(df, df.columns, probs)
    assert set(got) == set("abcd")
    for name, values in columns.items():
        assert got[name] == pytest.approx(np.quantile(values, probs), rel=1e-12)


def test_residuals_do_not_change_with_the_scale_of_a_feature(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(1e6, 1, 300), rng.normal(size=300)
    y = 2 + 5 * a + b + rng.normal(size=300)
    df = spark.createDataFrame([*zip(a.tolist(), b.tolist(), y.tolist())], "a double, b double, y double").repartition(5)
    design = np.column_stack([np.ones(300), a - 1e6, b])
    residual = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    want = [300, *np.quantile(residual, (0, 0.25, 0.5, 0.75, 1)), 297, np.sqrt((residual**2).sum() / 297)]
    for scaled in (df, df.withColumn("b", F.col("b") * 1e-9)):
        assert list(stats.residual_summary(scaled, "y", ["a", "b"]).first()) == pytest.approx(want, abs=1e-6)
    twin = df.withColumn("b", 3 * F.col("a"))
    assert list(stats.residual_summary(twin, "y", ["a", "b"]).first()) == [300] + [None] * 7


def test_as_many_rows_as_terms_have_no_estimates(spark):
    df = spark.createDataFrame([(float(i), float(i * i), float(i**3)) for i in range(3)], "a double, b double, y double")
    assert [(r.n, r.estimate) for r in stats.ols(df, "y", ["a", "b"]).collect()] == [(3, None)] * 3
    assert stats.ols(df.limit(0), "y", ["a", "b"]).first().n == 0


def test_count_text_must_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("1,200",), ("12\n",), ("",), (None,)], "t string")
    got = df.select(count_value("t"), count_problem("t")).collect()
    assert [tuple(r) for r in got] == [(1200, False), (None, True), (0, False), (0, False)]


def test_numeric_columns_are_chosen_by_type(spark):
    df = spark.sql("select 1 a, '2' b, cast(null as double) c, 1.5BD `d.e`, true f, date'2020-01-01' g, array(1) h")
    assert numeric_only(df).columns == ["a", "c", "d.e"]
