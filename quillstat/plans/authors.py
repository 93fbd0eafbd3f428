"""Jobs that build the per-author tables from the stored catalogue.

Each job takes a session and the folder holding the stored tables and returns
a DataFrame. Jobs that produce a named table write it (see
:func:`quillstat.plans.common.save_table`) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators import authors as A
from quillstat.operators.ranking import ntile_profile
from quillstat.operators.stats import spread_quantiles
from quillstat.operators.works import merge_works_texts
from quillstat.plans.common import save_table, works_raw, works_typed
from quillstat.sources.tables import read_table


def author_length_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of story length per author, over works that have a stored text."""
    joined = merge_works_texts(works_raw(spark, tables_dir),
                               read_table(spark, tables_dir, "work_texts"))
    return save_table(spark, A.author_length(joined), "author_length")


def author_popularity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit statistics per author over every works row."""
    return save_table(spark, A.author_popularity(works_typed(spark, tables_dir)),
                      "author_popularity")


def author_log_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base-10 log hit statistics per author, zero-hit rows counted apart."""
    return A.author_log_popularity(works_typed(spark, tables_dir))


def post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works rows per author, most prolific first."""
    return A.post_counts(works_raw(spark, tables_dir))


def posts_and_kudos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works rows and mean kudos per author."""
    return A.posts_and_kudos(works_typed(spark, tables_dir))


def post_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated works per author and calendar bucket."""
    return A.post_buckets(works_typed(spark, tables_dir))


def author_cadence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting cadence per author, counted in buckets; written as a table."""
    cadence = A.author_cadence(A.post_buckets(works_typed(spark, tables_dir)), "buckets")
    return save_table(spark, cadence, "author_cadence")


def author_cadence_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting cadence per author, counting posts instead of buckets."""
    return A.author_cadence(A.post_buckets(works_typed(spark, tables_dir)), "posts")


def author_top_tags_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's three most used free-form tags; written as a table."""
    tags = A.author_top_tags(works_raw(spark, tables_dir),
                             read_table(spark, tables_dir, "work_tags"))
    return save_table(spark, tags, "author_tags")


def build_author_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-author analysis table as one lazy plan (nothing written)."""
    raw = works_raw(spark, tables_dir)
    typed = works_typed(spark, tables_dir)
    texts = read_table(spark, tables_dir, "work_texts")
    tags = read_table(spark, tables_dir, "work_tags")
    cadence = A.author_cadence(A.post_buckets(typed), "buckets")
    popularity = A.author_popularity(typed)
    length = A.author_length(merge_works_texts(raw, texts))
    top = A.author_top_tags(raw, tags)
    return A.author_features(cadence, popularity, length, top)


def author_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-author analysis table, written as the authors table."""
    return save_table(spark, build_author_features(spark, tables_dir), "authors")


def author_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors table for downstream jobs: built once, saved, read back."""
    return author_features_table(spark, tables_dir)


def word_length_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do authors of longer stories get more hits? Six tiles by mean word count."""
    authors = build_author_features(spark, tables_dir)
    return ntile_profile(authors, "avg_word_count", 6, "avg_rating", "author")


def posting_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten tiles of authors by total posts, with each tile's mean hits."""
    authors = build_author_features(spark, tables_dir)
    return ntile_profile(authors, "total_posts", 10, "avg_rating", "author")


def standout_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whose mean hits exceed twenty times the mean over all authors."""
    return A.standout_authors(A.author_popularity(works_typed(spark, tables_dir)))


def author_tag_combos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-three tag combination per author and how many authors share it."""
    top = A.author_top_tags(works_raw(spark, tables_dir),
                            read_table(spark, tables_dir, "work_tags"))
    return A.tag_combos(top)


def rating_by_tag_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors and mean hits per tag in each top-tag slot (null is a group)."""
    authors = build_author_features(spark, tables_dir)
    stacked = authors.select(
        "avg_rating",
        F.explode(F.array(*[F.struct(F.lit(s).alias("slot"), F.col(s).alias("tag"))
                            for s in ("tag1", "tag2", "tag3")])).alias("st"))
    return (stacked.groupBy(F.col("st.slot").alias("slot"), F.col("st.tag").alias("tag"))
            .agg(F.count(F.lit(1)).alias("n_authors"),
                 F.avg("avg_rating").alias("mean_avg_rating")))


def frequent_poster_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median hits of authors posting at least monthly versus the rest."""
    authors = build_author_features(spark, tables_dir)
    grp = F.when(F.col("avg_posts_year") >= 12, F.lit("frequent")).otherwise(F.lit("occasional"))
    authors = authors.select("author", "avg_rating", grp.alias("grp"))
    medians = [(g, m) for g, (m,) in spread_quantiles(authors, "avg_rating", (0.5,), "grp").items()]
    return (authors.groupBy("grp")
            .agg(F.count(F.lit(1)).alias("n_authors"),
                 F.avg("avg_rating").alias("mean_avg_rating"))
            .join(spark.createDataFrame(medians, "grp string, median_avg_rating double"), "grp", "left"))
