"""Quantiles over many tasks, and text classifiers with few labels."""

import numpy as np
import pytest
from quillstat.operators import stats
from quillstat.plans import analysis


def test_quantiles_of_groups_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.lognormal(size=101), "b": np.repeat([1.0, 2.0], 20), "c": np.array([7.0])}
    rows = [(g, float(x), i) for g, xs in groups.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame([*rows, ("a", None, -1), ("d", None, 0)], "g string, x double, i int")
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = stats.spread_quantiles(df, "x", probs, "g")
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g] == pytest.approx(np.quantile(xs, probs))
    assert stats.spread_quantiles(df, "x", (0.5,))[None] == pytest.approx([np.median([r[1] for r in rows])])
    assert stats.spread_quantiles(df.where("x is null"), "x", (0.5,)) == {}


def test_profile_of_columns(spark):
    df = spark.createDataFrame([(1, 5.0, None), (2, 5.0, None), (4, None, None)], "a long, b double, c double")
    got = {r["column"]: r for r in stats.profile(df, ["a", "b", "c"]).collect()}
    assert [got["a"][k] for k in ("min", "q1", "median", "q3", "max", "n_rows", "n_missing")] == [1, 1.5, 2, 3, 4, 3, 0]
    assert got["a"]["mean"] == pytest.approx(7 / 3)
    assert (got["b"]["median"], got["b"]["n_missing"], got["c"]["median"], got["c"]["n_missing"]) == (5, 1, None, 3)


def test_outlier_fences_include_their_ends(spark):
    # quartiles 2 and 4, so the fences are -1 and 7
    for last, kept in ((7.0, 5), (7.5, 4)):
        df = spark.createDataFrame([(x,) for x in (1.0, 2.0, 3.0, 4.0, last)], "x double")
        assert stats.remove_outliers(df, "x").count() == kept


def test_authors_inside_the_fences_are_not_built_again(spark, small_dir):
    authors = analysis.authors_without_outliers(spark, small_dir)
    assert authors.inputFiles() == [] and authors.count() > 0
