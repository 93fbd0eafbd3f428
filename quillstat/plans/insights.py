"""Jobs that answer further questions about authors, stories and tags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions import log_metric, split_list
from quillstat.models.features import assign_split
from quillstat.models.tag_effects import expected_hits, fit_tag_effects
from quillstat.operators import authors as A
from quillstat.operators import stats as S
from quillstat.operators.ranking import global_positions
from quillstat.operators.text import story_measures, tokens
from quillstat.operators.works import POPULAR_KINDS, latest_works, tags_by_kind, work_hits
from quillstat.plans.authors import build_author_features
from quillstat.plans.common import save_table, works_raw, works_typed
from quillstat.plans.crawl import (
    crawled_works, extract_listing_tags, listing_cards, merge_works, merged_works, with_raw_texts)
from quillstat.session import checkpoint_root
from quillstat.sources.crawl import card_works
from quillstat.sources.tables import read_table


def author_career_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do authors draw more readers with each further story? Hits by story number.

    Stories are numbered by their place in the order of all authors' stories, less that of the
    author's first one, so no task sorts the stories of a prolific author.
    """
    stories = latest_works(works_raw(spark, tables_dir)).where(F.col("date_updated").isNotNull()).select(
        "author", "date_updated", "work_id", "num_hits")
    placed = global_positions(stories, ["author", "date_updated", "work_id"])
    careers = placed.groupBy("author").agg(F.min("pos").alias("first"), F.avg("num_hits").alias("mean")).join(
        placed.groupBy("author").count().where("count > 1"), "author", "left_semi").where("mean > 0")
    return (placed.join(careers, "author")
            .groupBy((F.col("pos") - F.col("first") + 1).alias("story_no"))
            .agg(F.count(F.lit(1)).alias("n_authors"), F.avg("num_hits").alias("mean_hits"),
                 F.avg(F.col("num_hits") / F.col("mean")).alias("mean_relative_hits")))


def lost_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors who have no row in the author table, and which of its parts they lack."""
    with_text = read_table(spark, tables_dir, "work_texts").select("work_id", F.lit(True).alias("has_text")).distinct()
    works = works_typed(spark, tables_dir).select("author", "work_id", "date_updated", "num_hits")
    return (works.join(with_text, "work_id", "left").groupBy("author").agg(
        F.count(F.lit(1)).alias("n_rows"), (F.count("date_updated") == 0).alias("no_date"),
        (F.count("has_text") == 0).alias("no_text"),
        (F.coalesce(F.max("num_hits"), F.lit(0)) == 0).alias("no_hits"))
        .where("no_date or no_text or no_hits"))


def author_tag_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How popular are the authors behind each top tag, every work weighing the same?"""
    works = works_typed(spark, tables_dir)
    top = A.author_top_tags(works, read_table(spark, tables_dir, "work_tags"))
    tags = top.select("author", F.explode(F.array("tag1", "tag2", "tag3")).alias("tag")).where("tag is not null")
    own = works.groupBy("author", "work_id").agg(F.max("num_hits").alias("hits")).groupBy("author").agg(
        F.count(F.lit(1)).alias("works"), F.sum("hits").alias("hits"))
    return (tags.join(own, "author").groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_authors"), F.sum("works").alias("n_works"), F.sum("hits").alias("total_hits"))
            .withColumn("mean_hits", F.col("total_hits") / F.col("n_works")))


def author_hits_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which authors are gaining readers? Hits that known works gained since the stored crawls."""
    checkpoint_root(spark)
    cards = crawled_works(spark, tables_dir).checkpoint()
    old = work_hits(works_typed(spark, tables_dir)).withColumnRenamed("hits", "old")
    new = work_hits(cards).withColumnRenamed("hits", "new")
    authors = merged_works(spark, tables_dir, cards, ["work_id", "author"]).select("work_id", "author")
    return (authors.join(old, "work_id").join(new, "work_id").groupBy("author").agg(
        F.count(F.lit(1)).alias("n_works"), F.sum("old").alias("old_hits"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("gained_hits"))
        .withColumn("growth", F.try_divide("gained_hits", "old_hits")))


def story_structure_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the structure of a story's text go with its hits? One correlation per measure."""
    hits = work_hits(works_typed(spark, tables_dir)).where("hits > 0")
    texts = read_table(spark, tables_dir, "work_texts").select("work_id", "body").distinct()
    checkpoint_root(spark)
    stories = texts.join(hits, "work_id").select(*story_measures("body"), log_metric("hits").alias("log_hits")).checkpoint()
    measures = [c for c in stories.columns if c != "log_hits"]
    found = S.correlation_matrix(stories, stories.columns).where(F.col("a").isin(measures) & (F.col("b") == "log_hits"))
    names = spark.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(found, F.col("measure") == F.col("a"), "left").select(
        "measure", F.lit(stories.count()).cast("long").alias("n_stories"), "r")


def popular_story_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words do stories with more than median hits use more than the others?"""
    checkpoint_root(spark)
    hits = work_hits(works_typed(spark, tables_dir))
    bodies = read_table(spark, tables_dir, "work_texts").select("work_id", "body").distinct()
    terms = bodies.join(hits.select("work_id"), "work_id", "left_semi").select(
        "work_id", F.explode(tokens("body")).alias("term")).groupBy("work_id", "term").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = terms.groupBy("work_id").agg(F.sum("n").alias("size")).join(hits, "work_id").checkpoint()
    middle = F.lit(S.one_row(sizes.agg(F.median("hits").alias("m")))["m"])
    stories = sizes.select("work_id", "size", F.coalesce(F.col("hits") > middle, F.lit(False)).alias("popular"))
    many = S.one_row(stories.agg(F.count_if("popular").alias("popular"), F.count_if(~F.col("popular")).alias("other")))
    share = F.col("n") / F.col("size")

    def mean(group, n):
        return F.sum(F.when(group, share).otherwise(0.0)) / n if n else F.lit(None).cast("double")

    return terms.join(stories, "work_id").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_stories"), mean(F.col("popular"), many["popular"]).alias("popular_share"),
        mean(~F.col("popular"), many["other"]).alias("other_share"))


def kudos_point_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of two scatter plots on 30 x 30 grids: kudos by date, mean kudos by number of posts."""
    works = works_typed(spark, tables_dir)
    by_date = works.where(F.col("date_updated").isNotNull()).select(F.unix_date("date_updated").alias("x"), F.col("num_kudos").alias("y"))
    by_posts = A.posts_and_kudos(works).select(F.col("count").alias("x"), F.col("average_kudos").alias("y"))
    return reduce(DataFrame.unionByName, [
        S.density_2d(points, "x", "y", 30, edges=True).select(
            F.lit(plot).alias("plot"), "x_bin", "y_bin", "x_lower", "y_lower", "n")
        for plot, points in (("kudos_by_date", by_date), ("mean_kudos_by_posts", by_posts))])


def hits_engagement_smooths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth mean of hits given bookmarks, and of log hits given log kudos and log bookmarks."""
    works = works_typed(spark, tables_dir)
    curves = []
    for column, scale in (("bookmarks", "raw"), ("kudos", "log"), ("bookmarks", "log")):
        x, y = F.col(f"num_{column}"), F.col("num_hits")
        points = works.select(x.alias("x"), y.alias("y")) if scale == "raw" else works.where((x > 0) & (y > 0)).select(
            log_metric(x).alias("x"), log_metric(y).alias("y"))
        curves.append(S.smooth_trend(points, "x", "y", 10, 101).select(
            F.lit(column).alias("x_column"), F.lit(scale).alias("scale"), "point", "x", "fitted"))
    return reduce(DataFrame.unionByName, curves)


def log_popularity_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density curves of authors' least, most, median and mean log hits on one axis."""
    checkpoint_root(spark)
    authors = A.author_log_popularity(works_typed(spark, tables_dir)).where("min_log is not null").checkpoint()
    ends = S.one_row(authors.agg(F.min("min_log").alias("lo"), F.max("max_log").alias("hi")))
    return reduce(DataFrame.unionByName, [
        S.kernel_density(authors, c, 512, (ends["lo"], ends["hi"])).select(F.lit(c).alias("statistic"), "point", "x", "density")
        for c in ("min_log", "max_log", "med_log", "avg_log")])


def whatif_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if levels of the model features taken from today's authors, saved for the grids.

    The narrow grid has the distinct levels of the training authors; the wide one all levels of
    the test authors without outliers.
    """
    checkpoint_root(spark)
    authors = assign_split(build_author_features(spark, tables_dir), "author").select(
        "author", "split", "avg_rating", *A.MODEL_FEATURES).checkpoint()
    rows = []
    for grid, chosen in (("narrow", authors.where("split = 'train'")),
                         ("wide", S.remove_outliers(authors, "avg_rating", 1.5).where("split = 'test'"))):
        levels = S.exact_quantiles(chosen, A.MODEL_FEATURES, (0.0, 0.25, 0.5, 0.75, 1.0))
        for feature, found in levels.items():
            found = sorted(set(found)) if grid == "narrow" else found
            rows += [(grid, feature, k, level) for k, level in enumerate(found, 1)]
    return save_table(spark, spark.createDataFrame(rows, "grid string, feature string, position int, level double"),
                      "scenario_levels")


def tag_hit_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which characters, pairings and themes go with more hits, length and other tags held equal?"""
    works = works_typed(spark, tables_dir).groupBy("work_id").agg(
        F.max("num_hits").alias("hits"), F.max("word_count").alias("word_count")).where("hits > 0")
    factors = fit_tag_effects(works, tags_by_kind(read_table(spark, tables_dir, "work_tags")))
    return save_table(spark, factors, "tag_hit_factors")


def new_work_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which newly crawled works draw more readers than their length and tags would suggest?

    Expected hits are learned from the stored works alone.
    """
    checkpoint_root(spark)
    cards = listing_cards(spark, tables_dir).checkpoint()  # pages are parsed once
    stored = works_raw(spark, tables_dir)
    unknown = card_works(cards).where("error is null").join(stored.select("work_id"), "work_id", "left_anti")
    new = merge_works(with_raw_texts(None, stored.limit(0)), unknown)  # new works have no stored rows
    lists = extract_listing_tags(spark, tables_dir, cards)
    tags = reduce(DataFrame.unionByName, [
        lists.select("work_id", F.lit(kind).alias("kind"), F.explode(kind).alias("text"))
        .select("work_id", "kind", F.explode(split_list("text")).alias("tag")) for kind in POPULAR_KINDS])
    works = expected_hits(new.select("work_id", "title", "author", "num_hits", "word_count"),
                          tags.where("tag != ''").distinct(), tag_hit_factors(spark, tables_dir))
    return works.select("work_id", "title", "author", "num_hits", "expected_hits",
                        (F.col("num_hits") / F.col("expected_hits")).alias("ratio"))
