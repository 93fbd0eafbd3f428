"""Splits, scaling, what-if grids, learners and stream jobs."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from quillstat.models.neural import fit_network, predict
from quillstat.operators.authors import author_popularity
from quillstat.plans.models import levels_grid
from quillstat.sources.tables import read_table, typed_works
from quillstat.streaming import jobs as S


def test_scenario_grids(spark, small_dir):
    levels = read_table(spark, small_dir, "scenario_levels")
    narrow = levels_grid(levels, "narrow")
    wide = levels_grid(levels, "wide")
    assert narrow.count() == 135 and narrow.distinct().count() == 135
    assert wide.count() == 625 and wide.distinct().count() < 625


def test_network_beats_constant_on_planted_signal(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 4))
    y = 100 + 30 * x[:, 0] - 20 * x[:, 1] + rng.normal(scale=2, size=400)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, y double").repartition(3)
    net = fit_network(df, ["a", "b", "c", "d"], "y", epochs=60, local_epochs=10, lr=0.01)
    mse = predict(df, net, "p").select(F.avg(F.pow(F.col("p") - F.col("y"), 2))).first()[0]
    assert mse < 0.25 * float(np.var(y))


def test_stream_author_popularity_matches_batch(spark, small_dir):
    base = tempfile.mkdtemp(prefix="quillstat-stream-")
    landing, target, ckpt = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    works = read_table(spark, small_dir, "works")
    part = F.pmod(F.xxhash64("work_id"), F.lit(3))
    for i in (2, 0):
        works.where(part == i).coalesce(1).write.mode("append").parquet(landing)
    S.run_author_popularity(spark, landing, target, ckpt, works.schema)
    works.where(part == 1).coalesce(1).write.mode("append").parquet(landing)
    streamed = S.run_author_popularity(spark, landing, target, ckpt, works.schema)
    batch = author_popularity(typed_works(works))
    a = sorted((r.author, r.min_rating, r.max_rating, r.med_rating, round(r.avg_rating, 9))
               for r in streamed.collect())
    b = sorted((r.author, r.min_rating, r.max_rating, r.med_rating, round(r.avg_rating, 9))
               for r in batch.collect())
    assert a == b


def _land_in_two_arrivals(spark, df, key):
    base = tempfile.mkdtemp(prefix="quillstat-stream-")
    landing, target, ckpt = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    part = F.pmod(F.xxhash64(key, "fetched_at"), F.lit(2))
    return landing, target, ckpt, part
