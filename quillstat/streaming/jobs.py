"""Structured Streaming ingestion: listing cards, work texts and author statistics.

Each job reads a folder where page or works files land and keeps a table with one current row
per key in its target folder. Progress is recorded in a checkpoint folder, so a restart neither
loses nor repeats input.

Every micro-batch publishes the rows it changes as a new part of the table
(:mod:`quillstat.sources.published`), and :func:`current` picks the one row per key that counts;
when a run ends, the table is rewritten to just these rows. Rows of pages are ranked by their own
values, so no state is kept for them. Author statistics keep counts in Spark's state store,
where sums commute. Hence arrival order, batching, restarts and repeated batches don't change
the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.functions import calendar_week, count_value, parse_date_text
from quillstat.session import checkpoint_root
from quillstat.sources import crawl as C
from quillstat.sources.html import parse_listing_pages, parse_work_pages
from quillstat.sources.published import publish, read_published

LISTING_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("html", T.StringType())])
WORK_PAGE_SCHEMA = T.StructType([
    T.StructField("work_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("html", T.StringType())])
CARD_FIELDS = ["title", "author", "date_updated", "rating", "pairing", "warning", "complete",
               "language", "word_count", "num_chapters", "num_comments", "num_kudos",
               "num_bookmarks", "num_hits"]


def _best(rows: DataFrame, keys: list, order: list[Column]) -> DataFrame:
    """The first row per key in the given order."""
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rn", first).where(F.col("_rn") == 1).drop("_rn")


def current(spark: SparkSession, target: str, keys: list, order: list[Column] | None = None) -> DataFrame:
    """The current row per key of a table kept by these jobs; by default the one written last."""
    return _best(read_published(spark, target, "rows"), keys, order or [F.desc("batch")]).drop("batch")


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Rows with an error that were left out of a table, each once."""
    return read_published(spark, target, "quarantine").distinct()


def _keep_current(spark: SparkSession, stream, target: str, checkpoint: str, keys: list,
                  order: list[Column] | None = None, error: str | None = None) -> None:
    """Run a stream over all input there is, and keep the table in ``target`` current.

    Rows whose ``error`` is set go to the quarantine table instead.
    """
    checkpoint_root(spark)
    order = order or [F.desc("batch")]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id))
        if error is None:
            publish(spark, target, {}, {"rows": rows})
            return
        rows = rows.checkpoint()  # pages are parsed once
        good = rows.where(F.col(error).isNull()).drop(error)
        publish(spark, target, {}, {"rows": _best(good, keys, order),
                                    "quarantine": rows.where(F.col(error).isNotNull()).drop("batch")})

    run = stream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run.awaitTermination()
    held = read_published(spark, target, "rows")
    if held is not None:
        publish(spark, target, {"rows": _best(held, keys, order)})


def run_listing_extract(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int = 1000) -> DataFrame:
    """Extract works from listing pages landing in ``source``; newest card per work.

    The kept card per work is the one from the latest fetched page, then the lowest page and
    position. Cards with an error are quarantined.
    """
    pages = (spark.readStream.schema(LISTING_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    cards = C.card_works(parse_listing_pages(pages).where(F.col("position") > 0)).select(
        "work_id", "page_id", "position", "fetched_at", *CARD_FIELDS, "error")
    order = [F.desc("fetched_at"), F.asc("page_id"), F.asc("position"), *map(F.desc, CARD_FIELDS)]
    _keep_current(spark, cards.writeStream, target, checkpoint, ["work_id"], order, "error")
    return current(spark, target, ["work_id"], order)


def run_work_text_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_batch: int = 1000) -> DataFrame:
    """Extract bodies from work pages landing in ``source``; latest good page per work.

    Pages without a publish date or body are quarantined and never replace a good page.
    """
    pages = (spark.readStream.schema(WORK_PAGE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    bodies = C.work_bodies(parse_work_pages(pages))
    order = [F.desc("fetched_at"), F.desc("publish_date"), F.desc("body")]
    _keep_current(spark, bodies.writeStream, target, checkpoint, ["work_id"], order, "error")
    return current(spark, target, ["work_id"], order)


def run_author_popularity(spark: SparkSession, source: str, target: str, checkpoint: str,
                          schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Per-author hit statistics over all works rows landing in ``source``.

    The state store keeps a count per (author, hits value): sums commute, so
    order and batching do not matter, and no author's rows are gathered in
    one place (a prolific author is spread over its distinct values). The
    author table follows from the counts: min, max, mean, and the
    interpolated median as a frequency-weighted percentile.
    """
    rows = (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    counts = (rows.select("author", count_value("num_hits").alias("hits"))
              .groupBy("author", "hits").agg(F.count(F.lit(1)).alias("n")))
    _keep_current(spark, counts.writeStream.outputMode("update"), target, checkpoint, ["author", "hits"])
    return author_stats_from_counts(current(spark, target, ["author", "hits"]))


def author_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Author popularity from (author, hits, n) counts."""
    return counts.groupBy("author").agg(
        F.min("hits").cast("bigint").alias("min_rating"),
        F.max("hits").cast("bigint").alias("max_rating"),
        F.percentile(F.col("hits").cast("double"), F.lit(0.5), F.col("n")).cast("double")
        .alias("med_rating"),
        (F.sum(F.col("hits") * F.col("n")) / F.sum("n")).cast("double").alias("avg_rating"))


def cadence_columns(buckets: Column) -> list[Column]:
    """Mean buckets per active year, month and week of an author's distinct (year, month, week) buckets.

    A year's mean over its active months is its number of buckets over that of its active
    months, and alike for weeks.
    """
    years = F.array_sort(F.array_distinct(F.transform(buckets, lambda b: b["year"])))

    def mean(part: str) -> Column:
        def of_year(year: Column) -> Column:
            own = F.filter(buckets, lambda b: b["year"] == year)
            return F.size(own) / F.size(F.array_distinct(F.transform(own, lambda b: b[part])))
        return F.aggregate(F.transform(years, of_year), F.lit(0.0), lambda total, m: total + m) / F.size(years)

    return [(F.size(buckets) / F.size(years)).alias("avg_posts_year"),
            mean("month").alias("avg_posts_month"), mean("week").alias("avg_posts_week")]


def run_author_cadence(spark: SparkSession, source: str, target: str, checkpoint: str,
                       schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Each author's posting cadence over all dated works rows landing in ``source``.

    An author's state is the number of posts and the distinct calendar buckets, a few dozen for
    each active year, however many works there are.
    """
    rows = (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    day = parse_date_text("date_updated")
    bucket = F.struct(F.year(day).alias("year"), F.month(day).alias("month"), calendar_week(day).alias("week"))
    cadence = rows.where(day.isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("total_posts"), F.collect_set(bucket).alias("buckets")).select(
        "author", "total_posts", *cadence_columns(F.col("buckets")))
    _keep_current(spark, cadence.writeStream.outputMode("update"), target, checkpoint, ["author"])
    return current(spark, target, ["author"])
