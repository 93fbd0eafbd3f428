"""Effects of tags on hits, against ridge regression in NumPy."""

import numpy as np
import pytest

from quillstat.models.tag_effects import expected_hits, fit_tag_effects
from quillstat.plans import insights


@pytest.fixture(scope="module")
def catalogue(spark):
    rng = np.random.default_rng(3)
    works = [(i, int(rng.integers(1, 5000)), int(rng.integers(0, 9000))) for i in range(120)]
    tags = sorted({(int(w), "characters" if t % 2 else "freeforms", f"t{t}")
                   for w, t in zip(rng.integers(0, 110, 400), rng.geometric(0.12, 400))})
    tags.append((999, "characters", "of no work"))
    return works, tags, (spark.createDataFrame(works, "work_id long, hits long, word_count long"),
                         spark.createDataFrame(tags, "work_id long, kind string, tag string"))


@pytest.mark.parametrize("common", [30, 3000])
def test_factors_equal_ridge_regression(catalogue, common):
    works, tags, tables = catalogue
    names = sorted({t[1:] for t in tags if t[0] != 999})
    a = np.zeros((len(works), len(names) + 2))
    a[:, 0], a[:, 1] = 1, np.log10([1 + w[2] for w in works])
    for work, *name in tags[:-1]:
        a[work, names.index(tuple(name)) + 2] = 1
    penalty = np.eye(a.shape[1])
    penalty[0, 0] = 0
    want = 10 ** np.linalg.solve(a.T @ a + penalty, a.T @ np.log10([w[1] for w in works]))
    got = {(r.kind, r.tag): r for r in fit_tag_effects(*tables, common=common).collect()}
    assert set(got) == {("base", ""), ("length", ""), *names}
    assert [got[k].factor for k in [("base", ""), ("length", ""), *names]] == pytest.approx(want.tolist(), rel=1e-7)
    assert all(got[k].n_works == a[:, j + 2].sum() for j, k in enumerate(names)) and got["base", ""].n_works == 120


def test_no_works_and_no_tags(spark, catalogue):
    works, tags = catalogue[2]
    none = fit_tag_effects(works.limit(0), tags)
    assert none.count() == 0
    assert expected_hits(works, tags, none).where("expected_hits is not null").count() == 0
    assert {r.kind for r in fit_tag_effects(works, tags.limit(0)).collect()} == {"base", "length"}


def test_forecast_covers_new_works_only(spark, small_dir):
    rows = insights.new_work_forecast(spark, small_dir).collect()
    stored = {r.work_id for r in spark.read.parquet(f"{small_dir}/works.parquet").select("work_id").collect()}
    assert rows and len({r.work_id for r in rows}) == len(rows) and not stored & {r.work_id for r in rows}
    assert all(r.expected_hits > 0 and r.ratio == pytest.approx(r.num_hits / r.expected_hits) for r in rows)
