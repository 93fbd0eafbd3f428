"""Per-author features: popularity, posting cadence, story length and top tags.

Inputs are typed works rows (see :func:`quillstat.sources.tables.typed_works`).
Every aggregate is a ``groupBy`` with map-side partial aggregation, so the
shuffle carries one partial row per (task, group) rather than every work; the
hot ``Anonymous`` author is therefore combined before it crosses the network.

Column names follow the analysis they feed: ``*_rating`` columns hold **hits**
and ``*_paragraph_count`` columns hold **chapters**.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.functions import calendar_week, chapter_count, count_value, split_list

AUTHOR_NUMERIC_COLUMNS = [
    "total_posts", "avg_posts_year", "avg_posts_month", "avg_posts_week",
    "min_rating", "max_rating", "med_rating", "avg_rating",
    "min_word_count", "max_word_count", "avg_word_count",
    "min_paragraph_count", "max_paragraph_count", "avg_paragraph_count",
    "log_avg_rating",
]
MODEL_FEATURES = ["total_posts", "avg_posts_year", "avg_word_count", "avg_paragraph_count"]


def author_popularity(works: DataFrame, hits: str = "num_hits") -> DataFrame:
    """Min, max, interpolated median and mean hits per author; every row counts."""
    h = F.col(hits)
    return works.groupBy("author").agg(
        F.min(h).cast("bigint").alias("min_rating"),
        F.max(h).cast("bigint").alias("max_rating"),
        F.median(h).cast("double").alias("med_rating"),
        F.avg(h).cast("double").alias("avg_rating"),
    )


def author_log_popularity(works: DataFrame, hits: str = "num_hits") -> DataFrame:
    """The same statistics over ``log10(hits)`` for rows with hits, plus ``n_zero``.

    Zero-hit rows have no log; they are counted apart so nothing is lost.
    """
    h = F.col(hits)
    lg = F.when(h > 0, F.log10(h.cast("double")))
    return works.groupBy("author").agg(
        F.min(lg).alias("min_log"),
        F.max(lg).alias("max_log"),
        F.median(lg).cast("double").alias("med_log"),
        F.avg(lg).alias("avg_log"),
        F.count_if(h == 0).cast("bigint").alias("n_zero"),
    )


def post_counts(works: DataFrame) -> DataFrame:
    """Works rows per author, most prolific first (ties by author)."""
    return (works.groupBy("author").agg(F.count(F.lit(1)).alias("n_posts"))
            .orderBy(F.desc("n_posts"), F.asc("author")))


def posts_and_kudos(works: DataFrame, kudos: str = "num_kudos") -> DataFrame:
    """Works rows and mean kudos per author."""
    return works.groupBy("author").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col(kudos)).cast("double").alias("average_kudos"),
    )


def post_buckets(works: DataFrame, date_col: str = "date_updated") -> DataFrame:
    """Dated works rows per (author, year, month, 7-day week); only non-empty buckets."""
    d = F.col(date_col)
    return (works.where(d.isNotNull())
            .select("author",
                    F.year(d).cast("int").alias("year"),
                    F.month(d).cast("int").alias("month"),
                    calendar_week(d).alias("week"))
            .groupBy("author", "year", "month", "week")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def author_cadence(buckets: DataFrame, unit: str = "buckets") -> DataFrame:
    """Total posts and mean posting frequency per active year, month and week.

    ``unit='buckets'`` counts buckets per period (the published cadence
    figures); ``unit='posts'`` counts dated rows. A year's mean over its active
    months is (figure for the year) / (active months), so one pass over the
    buckets per (author, year) gives all three frequencies without stacking a
    grouping per period.
    """
    if unit not in ("buckets", "posts"):
        raise ValueError("unit must be 'buckets' or 'posts'")
    per_year = buckets.groupBy("author", "year").agg(
        F.count(F.lit(1)).alias("nb"),
        F.sum("n_posts").alias("np"),
        F.size(F.collect_set("month")).alias("nm"),
        F.size(F.collect_set("week")).alias("nw"),
    )
    amount = F.col("nb") if unit == "buckets" else F.col("np")
    return per_year.groupBy("author").agg(
        F.sum("np").cast("bigint").alias("total_posts"),
        F.avg(amount.cast("double")).alias("avg_posts_year"),
        F.avg(amount / F.col("nm")).alias("avg_posts_month"),
        F.avg(amount / F.col("nw")).alias("avg_posts_week"),
    )


def author_length(joined: DataFrame) -> DataFrame:
    """Min, max and mean word count and chapter count per author of works with a text.

    ``joined`` holds stored (text) counts, one row per works-row x text-row.
    """
    return typed_author_length(joined.select(
        "author", count_value("word_count").alias("word_count"),
        chapter_count("num_chapters").alias("num_chapters")))


def typed_author_length(works: DataFrame) -> DataFrame:
    """The same for works whose counts are numbers already."""
    w, c = F.col("word_count"), F.col("num_chapters")
    return works.groupBy("author").agg(
        F.min(w).alias("min_word_count"),
        F.max(w).alias("max_word_count"),
        F.avg(w).cast("double").alias("avg_word_count"),
        F.min(c).alias("min_paragraph_count"),
        F.max(c).alias("max_paragraph_count"),
        F.avg(c).cast("double").alias("avg_paragraph_count"))


def work_tag_set(work_tags: DataFrame, kind: str) -> DataFrame:
    """Distinct non-empty (work_id, tag) pairs of one tag kind, held as joined text or arrays."""
    tags = F.col(kind) if work_tags.schema[kind].dataType.typeName() == "array" else split_list(kind)
    return (work_tags.select("work_id", F.explode(tags).alias("tag"))
            .where(F.col("tag") != "")
            .distinct())


def author_top_tags(works: DataFrame, work_tags: DataFrame, k: int = 3,
                    kind: str = "freeforms") -> DataFrame:
    """Each author's ``k`` most used tags as ``tag1..tagk``; ties by tag; null-padded.

    A tag counts once per work. The per-author ranking uses ``row_number`` with
    a ``<= k`` filter, which Spark plans as a window group limit with a partial
    top-k before the shuffle, so a prolific author never ships all its tags to
    one task.
    """
    author_works = works.select("author", "work_id").distinct()
    tags = work_tag_set(work_tags, kind)
    counts = (author_works.join(tags, "work_id")
              .groupBy("author", "tag").agg(F.count(F.lit(1)).alias("n")))
    rn = F.row_number().over(
        Window.partitionBy("author").orderBy(F.desc("n"), F.asc("tag")))
    top = counts.withColumn("rn", rn).where(F.col("rn") <= k)
    wide = top.groupBy("author").agg(
        *[F.max(F.when(F.col("rn") == i, F.col("tag"))).alias(f"tag{i}")
          for i in range(1, k + 1)])
    authors = works.select("author").distinct()
    return authors.join(wide, "author", "left")


def author_features(cadence: DataFrame, popularity: DataFrame, length: DataFrame,
                    tags: DataFrame) -> DataFrame:
    """The per-author analysis table (19 columns).

    Inner joins of cadence, popularity and length, a left join of top tags, and
    ``log_avg_rating = ln(avg_rating)``; authors whose mean hits is 0 have no
    log and are dropped. All four inputs are aggregates keyed by author, so
    each is already hash-partitioned on the join key.
    """
    out = (cadence.join(popularity, "author").join(length, "author")
           .join(tags, "author", "left")
           .where(F.col("avg_rating") > 0)
           .withColumn("log_avg_rating", F.ln(F.col("avg_rating"))))
    return out.select(
        "author", "total_posts", "avg_posts_year", "avg_posts_month", "avg_posts_week",
        "min_rating", "max_rating", "med_rating", "avg_rating",
        "min_word_count", "max_word_count", "avg_word_count",
        "min_paragraph_count", "max_paragraph_count", "avg_paragraph_count",
        "tag1", "tag2", "tag3", "log_avg_rating")


def standout_authors(popularity: DataFrame, k: float = 20.0) -> DataFrame:
    """Authors whose mean hits exceed ``k`` times the mean over all authors.

    The global mean is a one-row aggregate joined back by a broadcast of that
    single row, so nothing is collected to the Spark driver.
    """
    m = popularity.agg(F.avg("avg_rating").alias("_m"))
    return (popularity.crossJoin(F.broadcast(m))
            .where(F.col("avg_rating") > F.lit(k) * F.col("_m"))
            .drop("_m"))


def tag_combos(top_tags: DataFrame) -> DataFrame:
    """Top three tags joined with ``','`` and the number of authors sharing it."""
    combo = F.concat(F.col("tag1"), F.lit(","), F.col("tag2"), F.lit(","), F.col("tag3"))
    with_combo = top_tags.select("author", combo.alias("tag_combo"))
    counts = (with_combo.where(F.col("tag_combo").isNotNull())
              .groupBy("tag_combo").agg(F.count(F.lit(1)).alias("n_authors")))
    return with_combo.join(counts, "tag_combo", "left").select(
        "author", "tag_combo", "n_authors")
