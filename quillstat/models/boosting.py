"""Gradient-boosted trees whose whole tuning grid is fitted from one pass over the rows.

Inputs are cut at quantiles into ``BINS`` bins, so rows that share all bins can't be told apart
by any tree. For squared error their number, sum and sum of squares are all that training and
validation need: one aggregate over the rows gives these per cell of bins and fold, at most
``BINS`` to the power of the number of features, however many rows there are. All settings and
folds are then fitted from that table, each group of settings in a task of its own.

Trees are symmetric: all nodes of a level split at the same place. A leaf's value is its sum of
residuals over its number of rows plus the regularization.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quillstat.models.features import Standardizer
from quillstat.models.regress import fold_column

RATES = (0.01, 0.02, 0.03, 0.04)
DEPTHS = (9, 8, 7, 6, 5, 4)  # the longest fits start first
REGULARIZATION = (1.0, 3.0, 10.0, 50.0)
FOLDS = 6
TREES = 300  # enough for the lowest rate to close 95 % of the gap to the target
BINS = 16


def boost(bins: np.ndarray, rows: np.ndarray, sums: np.ndarray, depth: int, rates: np.ndarray,
          reg: float, trees: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit several models side by side: ``rows[m, c]`` rows of cell c with target sum ``sums[m, c]``.

    ``bins[c, f]`` is the bin of cell c in feature f. Returned are each model's predictions per
    cell, its mean, and per tree the split places (feature * bins + last bin of the low side)
    and the leaf values, learning rate included.
    """
    models, cells = rows.shape
    width, n_features = int(bins.max(initial=0)) + 1, bins.shape[1]
    mean = sums.sum(axis=1) / np.maximum(rows.sum(axis=1), 1)
    predicted = np.repeat(mean[:, None], cells, axis=1)
    line, weight = np.arange(models)[:, None], rows.ravel()
    places = np.zeros((trees, models, depth), np.int32)
    values = np.zeros((trees, models, 1 << depth))
    for tree in range(trees):
        residual = (sums - rows * predicted).ravel()
        leaf = np.zeros((models, cells), np.int64)
        for level in range(depth):
            shape, gains = (models, 1 << level, width), []
            for f in range(n_features):
                at = (((line << level) + leaf) * width + bins[:, f]).ravel()
                low = np.bincount(at, residual, np.prod(shape)).reshape(shape).cumsum(axis=2)
                many = np.bincount(at, weight, np.prod(shape)).reshape(shape).cumsum(axis=2)
                high, rest = low[:, :, -1:] - low, many[:, :, -1:] - many
                gains.append((low * low / (many + reg) + high * high / (rest + reg)).sum(axis=1))
            best = np.concatenate(gains, axis=1).argmax(axis=1)
            places[tree, :, level] = best
            leaf = 2 * leaf + (bins[:, best // width].T > (best % width)[:, None])
        at, size = ((line << depth) + leaf).ravel(), models << depth
        leaves = np.bincount(at, residual, size) / (np.bincount(at, weight, size) + reg)
        values[tree] = leaves.reshape(models, -1) * rates[:, None]
        predicted += np.take_along_axis(values[tree], leaf, axis=1)
    places = places // width * BINS + places % width
    return predicted, mean, places, values


@dataclass
class BoostedTrees:
    """A fitted model with the scaler, cuts and settings that it was trained with."""

    scaler: Standardizer
    cuts: list[list[float]]  # per feature, of the standardized values
    settings: dict
    mean: float
    places: np.ndarray  # (trees, depth)
    values: np.ndarray  # (trees, leaves)

    def transform(self, df: DataFrame, out: str = "pred_rating") -> DataFrame:
        """``df`` plus the prediction; null where a feature is null."""
        names = df.columns

        def score(batches):
            for batch in batches:
                bins = batch.column("_bins")
                known = bins.is_valid().to_numpy(zero_copy_only=False)
                high = bins.drop_null().flatten().to_numpy().reshape(-1, len(self.cuts))
                total = np.full(len(high), self.mean)
                for places, values in zip(self.places, self.values):
                    leaf = np.zeros(len(high), np.int64)
                    for place in places:
                        leaf = 2 * leaf + (high[:, place // BINS] > place % BINS)
                    total += values[leaf]
                found = np.full(len(known), np.nan)
                found[known] = total
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), pa.array(found, mask=~known)], [*names, out])

        binned = df.withColumn("_bins", F.array(*bin_columns(self.scaler, self.cuts)))
        binned = binned.withColumn("_bins", F.when(~F.exists("_bins", F.isnull), F.col("_bins")))
        return binned.mapInArrow(score, StructType([*df.schema, StructField(out, DoubleType())]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of trees, and what else it needs as one row."""
        about = {"columns": self.scaler.columns, "means": self.scaler.means, "sds": self.scaler.sds,
                 "cuts": self.cuts, "settings": self.settings, "mean": self.mean}
        trees = [(k, p.tolist(), v.tolist()) for k, (p, v) in enumerate(zip(self.places, self.values))]
        spark.createDataFrame([(json.dumps(about),)], "about string").write.parquet(f"{path}/about")
        spark.createDataFrame(trees, "tree int, places array<int>, leaves array<double>").write.parquet(
            f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        about = json.loads(spark.read.parquet(f"{path}/about").first()[0])
        trees = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
        scaler = Standardizer(about["columns"], about["means"], about["sds"])
        return cls(scaler, about["cuts"], about["settings"], about["mean"],
                   np.array([t.places for t in trees]), np.array([t.leaves for t in trees]))


def bin_columns(scaler: Standardizer, cuts: list[list[float]]) -> list[Column]:
    """Per feature the number of cuts below its standardized value; null for null."""
    return [reduce(add, [(scaler.z(c) > F.lit(cut)).cast("int") for cut in own], F.when(
        F.col(c).isNotNull(), F.lit(0))).alias(f"_bin{k}")
        for k, (c, own) in enumerate(zip(scaler.columns, cuts))]


def quantile_cuts(train: DataFrame, scaler: Standardizer) -> list[list[float]]:
    """Up to ``BINS - 1`` distinct cuts per feature, at even steps of rank."""
    ranks = [k / BINS for k in range(1, BINS)]
    row = train.agg(*(F.percentile_approx(scaler.z(c), ranks, 100 * BINS).alias(c) for c in scaler.columns)).first()
    return [sorted(set(row[c] or ())) for c in scaler.columns]


def fit_boosted(train: DataFrame, target: str, features: list, key: str, trees: int = TREES,
                seed: int = 42) -> BoostedTrees:
    """Tune rate, depth and regularization by cross-validation and refit on all of ``train``.

    The setting with the lowest mean squared error over the folds wins, the first of equals.
    """
    spark = train.sparkSession
    scaler = Standardizer.fit(train, features)
    cuts = quantile_cuts(train, scaler)
    y = F.col(target).cast("double")
    cells = train.select(*bin_columns(scaler, cuts), fold_column(key, FOLDS, seed).alias("fold"), y.alias("y")).groupBy(
        *(f"_bin{k}" for k in range(len(features))), "fold").agg(
        F.count("y").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q")).toPandas()
    bins, cell = np.unique(cells.iloc[:, :len(features)].to_numpy(np.int64), axis=0, return_inverse=True)
    held = np.zeros((3, FOLDS, len(bins)))  # rows, sums and sums of squares of each fold
    held[:, cells["fold"], cell] = cells[["n", "s", "q"]].to_numpy(np.float64).T
    rows, sums, _ = held.sum(axis=1)
    groups = [(depth, reg) for depth in DEPTHS for reg in REGULARIZATION]
    rates = np.repeat(RATES, FOLDS)

    def validate(batches):
        for batch in batches:
            for depth, reg in (groups[k] for k in batch["id"]):
                n, s, q = np.tile(held, (1, len(RATES), 1))
                p = boost(bins, rows - n, sums - s, depth, rates, reg, trees)[0]
                error = (q - 2 * p * s + n * p * p).sum(axis=1).reshape(len(RATES), FOLDS)
                mse = (error / np.maximum(n.sum(axis=1).reshape(error.shape), 1)).mean(axis=1)
                yield pd.DataFrame({"depth": depth, "reg": reg, "rate": RATES, "mse": mse})

    tried = spark.range(0, len(groups), 1, len(groups)).mapInPandas(
        validate, "depth int, reg double, rate double, mse double").collect()
    best = min(tried, key=lambda r: (r.mse, r.depth, r.rate, r.reg))

    def refit(batches):
        for batch in batches:
            if batch.num_rows:
                _, mean, places, values = boost(
                    bins, rows[None], sums[None], best.depth, np.array([best.rate]), best.reg, trees)
                yield pa.RecordBatch.from_arrays([
                    pa.array(mean), pa.array([places.tobytes()]), pa.array([values.tobytes()])],
                    ["mean", "places", "leaves"])

    model = spark.range(0, 1, 1, 1).mapInArrow(refit, "mean double, places binary, leaves binary").first()
    return BoostedTrees(
        scaler, cuts, {"depth": best.depth, "rate": best.rate, "regularization": best.reg, "cv_mse": best.mse},
        model.mean, np.frombuffer(model.places, np.int32).reshape(trees, -1),
        np.frombuffer(model.leaves).reshape(trees, -1))
