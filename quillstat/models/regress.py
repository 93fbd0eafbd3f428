"""Popularity regressors: tuned random forests on Spark ML.

Inputs are the four model features standardized with the training rows'
mean and population standard deviation; the target is an author's mean hits.
Tuning is k-fold cross-validation with a fold column drawn from a seeded
hash, so folds do not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.models.features import Standardizer
from quillstat.operators.text import uniform_hash

# Tuning grid: tree depths and the minimum rows per leaf.
DEPTHS = [5, 9]
MIN_ROWS_PER_LEAF = [1, 8]
TREES = 50


@dataclass
class FittedRegressor:
    """A fitted model with the scaler and settings it was trained with."""

    model: object
    scaler: Standardizer
    features: list
    settings: dict

    def transform(self, df: DataFrame, out: str = "pred_rating") -> DataFrame:
        z = self.scaler.transform(df)
        vec = VectorAssembler(inputCols=[f"z_{c}" for c in self.features],
                              outputCol="_features").transform(z)
        return (self.model.transform(vec).withColumnRenamed("prediction", out)
                .drop("_features", *[f"z_{c}" for c in self.features]))


def fold_column(key: str, folds: int, seed: int):
    """Fold number 0..folds-1 from a seeded hash of the key."""
    return F.floor(uniform_hash(f"fold:{seed}", F.col(key)) * folds).cast("int")


def fit_forest(train: DataFrame, target: str, features: list, key: str,
               folds: int = 3, seed: int = 42, parallelism: int = 4) -> FittedRegressor:
    """Tune and refit a random forest by k-fold cross-validation.

    Every setting of depth x minimum leaf size is scored by mean squared error over
    ``folds`` folds; the best is refitted on all training rows. All trees of a forest
    grow together, so a fit takes one round of Spark jobs per level, not per tree.
    """
    scaler = Standardizer.fit(train, features)
    assembled = VectorAssembler(inputCols=[f"z_{c}" for c in features],
                                outputCol="_features").transform(scaler.transform(train))
    assembled = (assembled.withColumn("_fold", fold_column(key, folds, seed))
                 .select("_features", "_fold", F.col(target).cast("double").alias("_y")).cache())
    forest = RandomForestRegressor(featuresCol="_features", labelCol="_y", seed=seed,
                                   numTrees=TREES)
    grid = (ParamGridBuilder()
            .addGrid(forest.maxDepth, DEPTHS)
            .addGrid(forest.minInstancesPerNode, MIN_ROWS_PER_LEAF)
            .build())
    evaluator = RegressionEvaluator(labelCol="_y", predictionCol="prediction", metricName="mse")
    cv = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="_fold", parallelism=parallelism, seed=seed)
    fitted = cv.fit(assembled)
    assembled.unpersist()
    best = fitted.bestModel
    settings = {"maxDepth": best.getMaxDepth(), "numTrees": TREES,
                "minInstancesPerNode": best.getMinInstancesPerNode(),
                "cv_mse": float(min(fitted.avgMetrics))}
    return FittedRegressor(best, scaler, features, settings)


def regression_metrics(pred: DataFrame, target: str, pred_col: str = "pred_rating",
                       split: str = "split") -> DataFrame:
    """Rows, mean squared error and its root per split."""
    err = F.pow(F.col(pred_col) - F.col(target).cast("double"), 2)
    return (pred.groupBy(F.col(split).alias("split"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))
