"""Model jobs: splits, scaling, text classifiers, popularity models and what-if grids."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.models.boosting import BoostedTrees, fit_boosted
from quillstat.models.classify import accuracy_by_split, coefficients, fit_text_classifier
from quillstat.models.features import Standardizer, assign_split
from quillstat.models.neural import fit_network, predict
from quillstat.models.regress import fit_forest, regression_metrics
from quillstat.operators.authors import MODEL_FEATURES
from quillstat.operators.stats import remove_outliers
from quillstat.operators.text import body_lines
from quillstat.operators.works import latest_works
from quillstat.plans.authors import build_author_features
from quillstat.plans.common import new_version, save_table
from quillstat.sources.tables import read_table

SEED = 42

# --------------------------------------------------------------------------- splits, scaling

def train_test_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                     seed: int = SEED) -> DataFrame:
    """Every author assigned to 'train' or 'test', about 80/20, by a seeded hash."""
    authors = build_author_features(spark, tables_dir)
    return assign_split(authors.select("author"), "author", test_fraction, seed)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the four model features over all author rows."""
    authors = build_author_features(spark, tables_dir)
    scaler = Standardizer.fit(authors, MODEL_FEATURES)
    return scaler.transform(authors.select("author", *MODEL_FEATURES)).select(
        "author", *[f"z_{c}" for c in MODEL_FEATURES])


# --------------------------------------------------------------------------- text classifiers

def rating_documents(spark: SparkSession, tables_dir: str, test_fraction: float = 0.3,
                     seed: int = SEED) -> DataFrame:
    """Distinct (work_id, body) texts of known works, labelled with the work's rating."""
    texts = read_table(spark, tables_dir, "work_texts").select("work_id", "body").distinct()
    labels = latest_works(read_table(spark, tables_dir, "works")).select(
        "work_id", F.col("rating").alias("label"))
    docs = texts.join(labels, "work_id")
    return assign_split(docs, "work_id", test_fraction, seed, salt="text-split")


def _rating_model(spark: SparkSession, tables_dir: str):
    """The labelled documents, the fitted classifier and where it is saved."""
    docs = save_table(spark, rating_documents(spark, tables_dir), "rating_documents")
    model = fit_text_classifier(docs.where(F.col("split") == "train"), text="body",
                                label="label")
    path = new_version(spark, "rating_classifier_model")
    model.write().save(path)
    return docs, model, path


def rating_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test accuracy of the audience-rating classifier on body text."""
    docs, model, _ = _rating_model(spark, tables_dir)
    return accuracy_by_split(model.transform(docs)).select("split", "n_docs", "accuracy", "error")


def classifier_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the rating classifier per label and term, plus intercepts."""
    _, model, _ = _rating_model(spark, tables_dir)
    return coefficients(model, spark)


def text_model_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions on test documents before and after saving and reloading the model."""
    docs, model, path = _rating_model(spark, tables_dir)
    reloaded = PipelineModel.load(path)
    test = docs.where(F.col("split") == "test").select("work_id", "body", "label")
    first = model.transform(test).select(
        "work_id", "body", "label", F.col("predicted_label").alias("first_label"))
    return reloaded.transform(first).select(
        "work_id", F.col("first_label").alias("prediction"),
        F.col("predicted_label").alias("reloaded_prediction"))


def labeled_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines with exactly one comma and text on both sides: label before it, text after.

    The text is lower-cased.
    """
    parts = F.split(F.col(line), ",", -1)
    return (lines.where(F.size(parts) == 2)
            .select(parts[0].alias("label"), F.lower(parts[1]).alias("text"))
            .where((F.col("label") != "") & (F.col("text") != "")))


def labeled_body_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and text of every body line with a single comma, as classifier input."""
    return labeled_lines(body_lines(read_table(spark, tables_dir, "work_texts")))


# --------------------------------------------------------------------------- popularity models

def _popularity_rows(spark: SparkSession, tables_dir: str, trimmed: bool) -> DataFrame:
    authors = build_author_features(spark, tables_dir)
    if trimmed:
        authors = remove_outliers(authors, "avg_rating", 1.5)
    return assign_split(authors.select("author", "avg_rating", *MODEL_FEATURES),
                        "author", 0.2, SEED)


def _forest(spark: SparkSession, tables_dir: str, trimmed: bool):
    """The population's rows and the forest fitted on its training rows."""
    suffix = "_trimmed" if trimmed else ""
    rows = save_table(spark, _popularity_rows(spark, tables_dir, trimmed), f"popularity_rows{suffix}")
    fitted = fit_forest(rows.where(F.col("split") == "train"), "avg_rating", MODEL_FEATURES, "author")
    save_table(spark, spark.createDataFrame([(json.dumps(fitted.settings),)], "settings string"),
               f"forest_settings{suffix}")
    return rows, fitted


def _boosted(spark: SparkSession, tables_dir: str, trimmed: bool) -> tuple[DataFrame, BoostedTrees]:
    """The population's rows and the boosted trees tuned and fitted on its training rows.

    The model is saved with its scaler and the chosen settings, and read back for scoring.
    """
    suffix = "_trimmed" if trimmed else ""
    rows = save_table(spark, _popularity_rows(spark, tables_dir, trimmed), f"popularity_rows{suffix}")
    path = new_version(spark, f"boosted_popularity{suffix}_model")
    fit_boosted(rows.where(F.col("split") == "train"), "avg_rating", MODEL_FEATURES, "author").save(spark, path)
    return rows, BoostedTrees.load(spark, path)


def boosted_popularity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of tuned gradient-boosted trees predicting authors' mean hits."""
    rows, fitted = _boosted(spark, tables_dir, False)
    return regression_metrics(fitted.transform(rows), "avg_rating")


def boosted_popularity_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned boosted trees refitted without authors outside the interquartile fences."""
    rows, fitted = _boosted(spark, tables_dir, True)
    return regression_metrics(fitted.transform(rows), "avg_rating")


def popularity_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of a tuned random forest predicting authors' mean hits."""
    rows, fitted = _forest(spark, tables_dir, False)
    return regression_metrics(fitted.transform(rows), "avg_rating")


def popularity_forest_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned forest refitted without authors outside the interquartile fences."""
    rows, fitted = _forest(spark, tables_dir, True)
    return regression_metrics(fitted.transform(rows), "avg_rating")


def neural_popularity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of a 4-16-32-1 network on all authors and on trimmed authors."""
    parts = []
    for population, trimmed in (("all", False), ("trimmed", True)):
        rows = _popularity_rows(spark, tables_dir, trimmed).cache()
        train = rows.where(F.col("split") == "train")
        scaler = Standardizer.fit(train, MODEL_FEATURES)
        scaled = scaler.transform(rows)
        zcols = [f"z_{c}" for c in MODEL_FEATURES]
        net = fit_network(scaled.where(F.col("split") == "train"), zcols, "avg_rating")
        pred = predict(scaled.select("split", "avg_rating", *zcols), net, "pred_rating")
        parts.append(regression_metrics(pred, "avg_rating")
                     .withColumn("population", F.lit(population)))
    return reduce(DataFrame.unionByName, parts).select("population", "split", "n", "mse", "rmse")


# --------------------------------------------------------------------------- what-if grids

def levels_grid(levels: DataFrame, grid: str) -> DataFrame:
    """Every combination of one level row per model feature; repeated levels repeat rows.

    The level table is small and fixed; each feature's level list is gathered
    in one aggregate row and the combinations come from successive explodes.
    """
    g = levels.where(F.col("grid") == grid)
    lists = g.groupBy().agg(*[
        F.sort_array(F.collect_list(F.when(F.col("feature") == f,
                                           F.struct("position", "level")))).alias(f)
        for f in MODEL_FEATURES])
    out = lists
    for f in MODEL_FEATURES:
        out = out.withColumn(f, F.explode(f)).withColumn(f, F.col(f).getField("level"))
    return out.select(*[F.col(f).cast("double") for f in MODEL_FEATURES])


def scenario_grid(spark: SparkSession, tables_dir: str, grid: str = "narrow") -> DataFrame:
    """All combinations of the hand-set what-if levels of the four model features."""
    return levels_grid(read_table(spark, tables_dir, "scenario_levels"), grid)


def scenario_predictions(spark: SparkSession, tables_dir: str, grid: str = "narrow") -> DataFrame:
    """Predicted mean hits of every what-if row by the tuned boosted trees.

    The narrow grid is scored by the model of all authors, the wide grid by
    the model without outliers. Written as the predictions table.
    """
    _, fitted = _boosted(spark, tables_dir, grid == "wide")
    rows = scenario_grid(spark, tables_dir, grid)
    pred = fitted.transform(rows).select(*MODEL_FEATURES, "pred_rating")
    return save_table(spark, pred, f"predictions_{grid}")


def _stacked(pred: DataFrame, pairs) -> DataFrame:
    return pred.select("pred_rating", F.explode(F.array(*pairs)).alias("s")).select(
        "pred_rating", "s.*")


def marginal_effects(spark: SparkSession, tables_dir: str, grid: str = "narrow") -> DataFrame:
    """Mean prediction at each level of each feature over the what-if grid."""
    pred = scenario_predictions(spark, tables_dir, grid)
    stacked = _stacked(pred, [F.struct(F.lit(f).alias("feature"), F.col(f).alias("level"))
                              for f in MODEL_FEATURES])
    return (stacked.groupBy("feature", "level")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("pred_rating").alias("rating_beh")))


PAIRS = [("avg_posts_year", "avg_word_count"), ("avg_posts_year", "avg_paragraph_count"),
         ("avg_word_count", "avg_paragraph_count")]


def pairwise_effects(spark: SparkSession, tables_dir: str, grid: str = "narrow") -> DataFrame:
    """Mean prediction per pair of levels for three feature pairs."""
    pred = scenario_predictions(spark, tables_dir, grid)
    stacked = _stacked(pred, [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                       F.col(a).alias("level_a"), F.col(b).alias("level_b"))
                              for a, b in PAIRS])
    return (stacked.groupBy("feature_a", "feature_b", "level_a", "level_b")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("pred_rating").alias("rating_beh")))



def trimmed_whatif_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of single levels and of pairs over the wide grid, without outlier authors."""
    pred = scenario_predictions(spark, tables_dir, "wide")
    none = (F.lit(None).cast("string"), F.lit(None).cast("double"))
    shown = [(F.lit(f), F.col(f), *none) for f in MODEL_FEATURES] + [
        (F.lit(a), F.col(a), F.lit(b), F.col(b)) for a, b in PAIRS]
    names = ["feature_a", "level_a", "feature_b", "level_b"]
    stacked = _stacked(pred, [F.struct(*(c.alias(n) for c, n in zip(row, names))) for row in shown])
    return stacked.groupBy(*names).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("pred_rating").alias("rating_beh"))
