"""Work-level operators: joins, current versions, engagement and tag popularity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.functions import ratio
from quillstat.operators.authors import work_tag_set
from quillstat.sources.tables import WORK_TEXT_COLUMNS, typed_columns

POPULAR_KINDS = ("relationships", "characters", "freeforms")


def merge_works_texts(works: DataFrame, texts: DataFrame) -> DataFrame:
    """Inner join of works rows and text rows on work_id, no de-duplication.

    A work with a works rows and b text rows gives a x b rows, as the full-text
    merge does. Columns that a caller does not select are pruned before the
    shuffle, so bodies only travel when asked for.
    """
    return works.join(texts, "work_id", "inner").select(
        *WORK_TEXT_COLUMNS, "tags", "summary", "publish_date", "body")


def _desc_nulls_last(c: str):
    return F.col(c).desc_nulls_last()


def latest_order(columns=WORK_TEXT_COLUMNS):
    """Preference of one version of a work over another (best first).

    Latest update (null lowest), then the highest figures, then the greatest
    stored texts column by column (null lowest). Only a date has its text apart
    (``_raw_date_updated``). Texts of figures would come last and are left out:
    versions that are equal up to there give the same typed row. So are texts
    behind the last of ``columns``, the ones that the caller needs of the best version.
    """
    figures = ["date_updated", "num_hits", "num_kudos", "num_bookmarks",
               "num_comments", "word_count", "num_chapters"]
    texts = ["title", "author", "_raw_date_updated", "rating", "pairing", "warning",
             "complete", "language"]
    deciding = max((n for n, c in enumerate(texts, 1) if c in columns), default=0)
    return [_desc_nulls_last(c) for c in figures + texts[:deciding]]


def latest_works(raw: DataFrame) -> DataFrame:
    """One current row per work_id: the latest crawled version of its metadata.

    ``raw`` is the stored works table; typing happens here so that ties can
    fall to the stored texts. ``row_number() <= 1`` per work_id plans as a
    window group limit, with a partial top-1 before the shuffle.
    """
    typed_rows = raw.select(*typed_columns(), F.col("date_updated").alias("_raw_date_updated"))
    rn = F.row_number().over(Window.partitionBy("work_id").orderBy(*latest_order()))
    return (typed_rows.withColumn("_rn", rn).where(F.col("_rn") == 1)
            .select(*WORK_TEXT_COLUMNS))


def work_engagement(works: DataFrame) -> DataFrame:
    """Per works row: kudos per hit and bookmarks per hit (null when hits = 0)."""
    return works.select(
        "work_id", "author", F.col("num_hits").alias("hits"),
        ratio("num_kudos", "num_hits").alias("kudos_per_hit"),
        ratio("num_bookmarks", "num_hits").alias("bookmarks_per_hit"))


def engaged_works(works: DataFrame, t: float = 0.1) -> DataFrame:
    """Works rows whose kudos per hit exceed ``t`` (strictly)."""
    kph = ratio("num_kudos", "num_hits")
    return (works.select("work_id", "author", F.col("num_hits").alias("hits"),
                         F.col("num_kudos").alias("kudos"), kph.alias("kudos_per_hit"))
            .where(F.col("kudos_per_hit") > t))


def threshold_counts(works: DataFrame, thresholds=(0.05, 0.1)) -> DataFrame:
    """Rows with hits and rows whose kudos per hit exceed each threshold, in one pass."""
    kph = ratio("num_kudos", "num_hits")
    aggs = [F.count_if(F.col("num_hits") > 0).alias("n_total")]
    aggs += [F.count_if(kph > t).alias(f"n_{i}") for i, t in enumerate(thresholds)]
    one = works.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                              F.col(f"n_{i}").alias("n_above"))
                     for i, t in enumerate(thresholds)])
    return one.select(F.inline(rows), "n_total").select(
        "threshold", F.col("n_total").cast("bigint").alias("n_total"),
        F.col("n_above").cast("bigint").alias("n_above"))


def work_hits(works: DataFrame) -> DataFrame:
    """A work's current hits: the largest num_hits among its works rows."""
    return works.groupBy("work_id").agg(F.max("num_hits").alias("hits"))


def tags_by_kind(work_tags: DataFrame, kinds=POPULAR_KINDS) -> DataFrame:
    """Distinct tags of each work: work_id, tag, kind."""
    return reduce(DataFrame.unionByName, [
        work_tag_set(work_tags, k).withColumn("kind", F.lit(k)) for k in kinds])


def tag_popularity(works: DataFrame, work_tags: DataFrame, kinds=POPULAR_KINDS) -> DataFrame:
    """Works and hits per tag of each kind; a tag counts once per work."""
    hits = work_hits(works)
    return (tags_by_kind(work_tags, kinds).join(hits, "work_id")
            .groupBy("kind", "tag")
            .agg(F.count(F.lit(1)).alias("n_works"),
                 F.sum("hits").cast("bigint").alias("total_hits"))
            .withColumn("mean_hits", F.col("total_hits") / F.col("n_works")))


def yearly_engagement(works: DataFrame) -> DataFrame:
    """Per year of last update: rows, total and mean hits, mean kudos per hit."""
    d = F.col("date_updated")
    return (works.where(d.isNotNull())
            .groupBy(F.year(d).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("num_hits").cast("bigint").alias("total_hits"),
                 F.avg("num_hits").cast("double").alias("mean_hits"),
                 F.avg(ratio("num_kudos", "num_hits")).alias("mean_kudos_per_hit")))


def group_hits(works: DataFrame, key, name: str) -> DataFrame:
    """Rows, mean and interpolated median hits per group."""
    return (works.groupBy(key.alias(name) if not isinstance(key, str) else F.col(key).alias(name))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("num_hits").cast("double").alias("mean_hits"),
                 F.median("num_hits").cast("double").alias("median_hits")))


def label_index(df: DataFrame, label: str) -> DataFrame:
    """Each label with its count and an index, most frequent first (ties by label).

    The ranking runs over one row per distinct label, a bounded set.
    """
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    idx = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("label"))) - 1
    return counts.select("label", "n", idx.cast("int").alias("label_index"))
