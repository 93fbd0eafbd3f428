"""Jobs that describe works and authors: distributions, trends, fits and comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators import stats as S
from quillstat.operators import works as W
from quillstat.operators.authors import AUTHOR_NUMERIC_COLUMNS, MODEL_FEATURES
from quillstat.operators.ranking import top_k
from quillstat.plans.authors import build_author_features
from quillstat.plans.common import works_typed
from quillstat.session import checkpoint_root
from quillstat.sources.tables import numeric_only


def hits_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of hits over all works rows, 30 equal-width bins."""
    return S.histogram(works_typed(spark, tables_dir), "num_hits", 30)


def log_hits_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of log10 hits over works rows with hits, with log10 counts."""
    w = works_typed(spark, tables_dir)
    logs = w.where(F.col("num_hits") > 0).select(
        F.log10(F.col("num_hits").cast("double")).alias("log_hits"))
    return S.histogram(logs, "log_hits", 30, log_counts=True)


def update_date_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works rows per 300-day span of last-update date."""
    return S.date_histogram(works_typed(spark, tables_dir), "date_updated", 300)


def kudos_hits_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point counts on a 30 x 30 grid of kudos against hits."""
    return S.density_2d(works_typed(spark, tables_dir), "num_kudos", "num_hits", 30)


def author_rating_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian KDE of authors' mean hits on a 512-point grid."""
    checkpoint_root(spark)
    means = works_typed(spark, tables_dir).groupBy("author").agg(F.avg("num_hits").alias("avg_rating"))
    return S.kernel_density(means.checkpoint(), "avg_rating", 512)


def hits_kudos_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares lines of hits on kudos and bookmarks, raw and log-log."""
    w = works_typed(spark, tables_dir).select("num_kudos", "num_bookmarks", "num_hits")
    parts = [S.linear_trend(w, x, "num_hits", scale)
             .withColumn("x_column", F.lit(x.replace("num_", "")))
             for x in ("num_kudos", "num_bookmarks") for scale in ("raw", "log")]
    return reduce(DataFrame.unionByName, parts)


def hits_kudos_smooth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cubic regression spline of hits given kudos, on 101 grid points."""
    return S.smooth_trend(works_typed(spark, tables_dir), "num_kudos", "num_hits", 10, 101)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between every pair of numeric author columns."""
    return S.correlation_matrix(build_author_features(spark, tables_dir), AUTHOR_NUMERIC_COLUMNS)


def lognormal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-normal fit of authors' mean hits with a one-sample KS statistic."""
    return S.lognormal_fit(build_author_features(spark, tables_dir), "avg_rating")


def lognormal_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted log-normal and normal densities of authors' mean hits on 1000 points."""
    return S.fitted_density_grid(build_author_features(spark, tables_dir), "avg_rating", 1000)


def hits_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated quartiles and deciles of hits over all works rows."""
    return S.quantiles(works_typed(spark, tables_dir), "num_hits")


def approx_hits_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and deciles of hits with rank error at most 0.1% of the rows."""
    return S.approx_quantiles(works_typed(spark, tables_dir), "num_hits")


def author_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, quartiles, mean and missing count of each numeric author column."""
    return S.profile(build_author_features(spark, tables_dir), AUTHOR_NUMERIC_COLUMNS)


def ols_log_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of log mean hits on the four model features, authors over 100 mean hits."""
    authors = build_author_features(spark, tables_dir).where(F.col("avg_rating") > 100)
    return S.ols(authors, "log_avg_rating", MODEL_FEATURES)


def ols_residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far authors' log mean hits lie from what the linear model expects."""
    checkpoint_root(spark)
    authors = build_author_features(spark, tables_dir).where(F.col("avg_rating") > 100).select(
        "log_avg_rating", *MODEL_FEATURES).checkpoint()
    return S.residual_summary(authors, "log_avg_rating", MODEL_FEATURES)


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author table's numeric columns, as input for correlations and models."""
    return numeric_only(build_author_features(spark, tables_dir))


def engagement_threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works rows with hits, and those with kudos per hit above 0.05 and 0.1."""
    return W.threshold_counts(works_typed(spark, tables_dir), (0.05, 0.1))


def work_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kudos per hit and bookmarks per hit of every works row."""
    return W.work_engagement(works_typed(spark, tables_dir))


def engaged_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works rows whose kudos per hit exceed 0.1."""
    return W.engaged_works(works_typed(spark, tables_dir), 0.1)


def yearly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, hits and kudos per hit per year of last update."""
    return W.yearly_engagement(works_typed(spark, tables_dir))


def audience_rating_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean and median hits per audience rating."""
    return W.group_hits(works_typed(spark, tables_dir), "rating", "rating")


def long_story_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median hits of works above and at most 4000 words."""
    grp = F.when(F.col("word_count") > 4000, F.lit("long")).otherwise(F.lit("short"))
    return W.group_hits(works_typed(spark, tables_dir), grp, "grp")


def top_works_by_hits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-read works by their current (largest) hit count."""
    hits = W.work_hits(works_typed(spark, tables_dir))
    return top_k(hits, k, [F.desc("hits"), F.asc("work_id")]).select(
        "rank", "work_id", F.col("hits").cast("bigint"))


def tag_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works and hits per character, pairing and free-form tag."""
    from quillstat.sources.tables import read_table
    return W.tag_popularity(works_typed(spark, tables_dir),
                            read_table(spark, tables_dir, "work_tags"))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience rating labels numbered by frequency, most frequent first."""
    return W.label_index(works_typed(spark, tables_dir), "rating")


def authors_without_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author rows whose mean hits lie inside the 1.5 IQR fences."""
    checkpoint_root(spark)
    authors = build_author_features(spark, tables_dir).checkpoint()  # fences and rows come from one build
    return S.remove_outliers(authors, "avg_rating", 1.5)
