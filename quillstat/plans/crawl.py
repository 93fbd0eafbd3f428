"""Jobs over saved crawl pages: extraction, text assembly, upserts and resume lists."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.operators import authors as A
from quillstat.operators.works import latest_order
from quillstat.plans.common import save_table
from quillstat.session import checkpoint_root, table_path
from quillstat.sources import crawl as C
from quillstat.sources.html import latest_cards, parse_listing_pages, parse_work_pages
from quillstat.sources.published import publish, read_published
from quillstat.sources.tables import (
    TAG_KINDS, WORK_TEXT_COLUMNS, load_work_tags, load_work_texts, read_table, typed_columns)

# Address prefix of the listing pages in the catalogue these jobs were built for.
LISTING_BASE = "https://fiction.example.org/tags/Skyward%20Reach%20Saga/works?page="

_WORK_COLUMNS = ["page_id", "position", "title", "author", "work_id", "date_updated", "rating",
                 "pairing", "warning", "complete", "language", "word_count", "num_chapters",
                 "num_comments", "num_kudos", "num_bookmarks", "num_hits", "error"]


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts of every card on the latest copy of each listing page."""
    return latest_cards(parse_listing_pages(read_table(spark, tables_dir, "listing_pages")))


def extract_listing_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed metadata of every card on the latest copy of each listing page.

    Cards without error are written as a works table, error cards to a
    quarantine table with their page and position.
    """
    cards = C.card_works(listing_cards(spark, tables_dir)).select(*_WORK_COLUMNS)
    out = save_table(spark, cards, "listing_cards")
    save_table(spark, out.where(F.col("error").isNull()).drop("error"), "crawled_works")
    save_table(spark, out.where(F.col("error").isNotNull()), "card_quarantine")
    return out


def extract_listing_tags(spark: SparkSession, tables_dir: str, cards: DataFrame | None = None) -> DataFrame:
    """The four tag lists of every card; written as a work_tags table.

    ``cards`` may hold the listing cards if they were read already.
    """
    cards = listing_cards(spark, tables_dir) if cards is None else cards
    return save_table(spark, C.card_tag_lists(cards), "crawled_work_tags")


def extract_card_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full ordered tag list and trimmed summary of every card."""
    return C.card_texts(listing_cards(spark, tables_dir)).drop("fetched_at")


def extract_work_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish date and body of each work's latest page; error pages quarantined apart."""
    parsed = parse_work_pages(read_table(spark, tables_dir, "work_pages"))
    out = save_table(spark, C.latest_work_bodies(parsed), "work_bodies")
    save_table(spark, out.where(F.col("error").isNotNull()), "work_page_quarantine")
    return out


def assemble_work_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New work_texts rows: card tags and summary joined to page date and body.

    Rows of works that the produced work_texts table does not hold yet are appended to it.
    """
    texts = C.card_texts(listing_cards(spark, tables_dir))
    bodies = C.latest_work_bodies(parse_work_pages(read_table(spark, tables_dir, "work_pages")))
    new = save_table(spark, C.assemble_texts(texts, bodies), "new_work_texts")
    path = table_path(spark, "work_texts")
    new.limit(0).write.mode("append").parquet(path)  # so that the table exists
    held = spark.read.schema(new.schema).parquet(path).select("work_id").distinct()
    save_table(spark, new.join(held, "work_id", "left_anti"), "added_work_texts").write.mode(
        "append").parquet(path)
    return new


def pending_work_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works seen on listing cards that still lack a usable full-work page."""
    cards = parse_listing_pages(read_table(spark, tables_dir, "listing_pages"))
    pages = parse_work_pages(read_table(spark, tables_dir, "work_pages"))
    return C.pending_work_pages(cards, pages)


def missing_listing_pages(spark: SparkSession, tables_dir: str, first: int = 1,
                          last: int | None = None, base: str = LISTING_BASE) -> DataFrame:
    """Listing page numbers in [first, last] with no saved copy holding a card.

    ``last`` defaults to the highest saved page number.
    """
    pages = read_table(spark, tables_dir, "listing_pages")
    if last is None:
        last = pages.agg(F.max("page_id").alias("m")).first()["m"] or 0
    return C.missing_listing_pages(spark, parse_listing_pages(pages), first, last, base)


def upsert_order(columns=WORK_TEXT_COLUMNS):
    """Preference among versions of a work when merging crawled rows into stored ones."""
    return ([F.col("date_updated").desc_nulls_last(), F.col("num_hits").desc_nulls_last(),
             F.col("_is_new").desc(), F.col("_fetched_at").desc_nulls_last(),
             F.col("_page_id").asc_nulls_last(), F.col("_position").asc_nulls_last()]
            + latest_order(columns)[2:])


def with_raw_texts(typed: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Typed works rows plus the text of their date, used only to break full ties.

    With ``raw`` (the stored text table) the text is the stored one;
    otherwise it is the typed date written as text.
    """
    date_text = F.col("date_updated").cast("string").alias("_raw_date_updated")
    if raw is not None:
        return raw.select(*typed_columns(), date_text)
    return typed.select(*WORK_TEXT_COLUMNS, date_text)


def merge_works(stored: DataFrame, new_rows: DataFrame, crawled: DataFrame | None = None,
                columns=WORK_TEXT_COLUMNS) -> DataFrame:
    """One current row per work over stored works and newly extracted cards.

    ``stored`` comes from :func:`with_raw_texts`; ``new_rows`` are typed card
    rows without error. The latest update wins, then the most hits, then a
    crawled row over a stored one, then the latest page fetch, the lowest page
    and position, then the remaining figures and texts. ``source`` tells
    whether the winner came from the crawl, and ``fetched_at``, ``page_id`` and
    ``position`` from where. ``crawled`` may hold such winners of earlier
    merges: the best row is the same whatever the order and number of merges.
    ``columns`` are the works columns to return; with few of them less is shuffled.
    """
    place = ["fetched_at", "page_id", "position"]
    s = stored.select(*WORK_TEXT_COLUMNS, "_raw_date_updated", F.lit(False).alias("_is_new"),
                      *[F.lit(None).cast(new_rows.schema[c].dataType).alias(f"_{c}") for c in place])
    for cards in [new_rows] if crawled is None else [new_rows, crawled]:
        s = s.unionByName(cards.select(
            *WORK_TEXT_COLUMNS, F.col("date_updated").cast("string").alias("_raw_date_updated"),
            F.lit(True).alias("_is_new"), *[F.col(c).alias(f"_{c}") for c in place]))
    rn = F.row_number().over(Window.partitionBy("work_id").orderBy(*upsert_order(columns)))
    return (s.withColumn("_rn", rn).where(F.col("_rn") == 1)
            .select(*columns,
                    F.when(F.col("_is_new"), F.lit("crawl")).otherwise(F.lit("stored"))
                    .alias("source"), *[F.col(f"_{c}").alias(c) for c in place]))


def crawled_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed works of the new listing pages, cards with an error left out."""
    return C.card_works(listing_cards(spark, tables_dir)).where(F.col("error").isNull())


def merged_works(spark: SparkSession, tables_dir: str, cards: DataFrame,
                 columns=WORK_TEXT_COLUMNS) -> DataFrame:
    """One current row per work over the stored works and ``cards``."""
    return merge_works(with_raw_texts(None, read_table(spark, tables_dir, "works")), cards, columns=columns)


def upsert_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge works extracted from the new listing pages into the stored works.

    The merged rows are written as the current version of the produced works
    table, keyed by work_id; a re-run with the same pages writes the same rows.
    """
    merged = merged_works(spark, tables_dir, crawled_works(spark, tables_dir))
    return save_table(spark, merged.select(*WORK_TEXT_COLUMNS, "source"), "works")


def refresh_authors(spark: SparkSession, tables_dir: str, catalogue: str | None = None) -> DataFrame:
    """Bring a new crawl batch into the catalogue and rebuild its author table, in one step.

    The catalogue holds current works, tags, texts, authors and quarantined cards and pages.
    All of its tables are published together: a job that dies leaves the last state, and a
    rerun with the same pages adds nothing. What earlier batches brought stays. ``catalogue``
    names its folder; without it each folder of stored tables has a catalogue of its own.
    """
    checkpoint_root(spark)
    folder = catalogue or table_path(spark, f"catalogue-{crc32(tables_dir.encode()):08x}")
    cards = listing_cards(spark, tables_dir).checkpoint()  # pages are parsed once
    pages = C.latest_work_bodies(parse_work_pages(read_table(spark, tables_dir, "work_pages"))).checkpoint()
    typed_cards = C.card_works(cards)

    held = read_published(spark, folder, "works")
    works = merge_works(with_raw_texts(None, read_table(spark, tables_dir, "works")),
                        typed_cards.where(F.col("error").isNull()),
                        None if held is None else held.where("source = 'crawl'")).checkpoint()

    tags = load_work_tags(read_table(spark, tables_dir, "work_tags")).unionByName(
        C.card_tag_lists(cards).select("work_id", *TAG_KINDS)).distinct()
    held_tags = read_published(spark, folder, "work_tags")
    new_tags = (tags if held_tags is None else tags.subtract(held_tags)).checkpoint()

    stored_texts = load_work_texts(read_table(spark, tables_dir, "work_texts")).drop("bad_date")
    new_texts = C.assemble_texts(C.card_texts(cards), pages).join(
        stored_texts.select("work_id"), "work_id", "left_anti")
    texts, held_texts = stored_texts.unionByName(new_texts), read_published(spark, folder, "work_texts")
    if held_texts is not None:
        texts = texts.join(held_texts.select("work_id"), "work_id", "left_anti")

    def whole(new: DataFrame, old: DataFrame | None) -> DataFrame:
        return new if old is None else new.unionByName(old.select(*new.columns))

    with_text = whole(texts.select("work_id"), None if held_texts is None else held_texts.select("work_id"))
    authors = A.author_features(
        A.author_cadence(A.post_buckets(works)), A.author_popularity(works),
        A.typed_author_length(works.join(with_text, "work_id", "left_semi")),
        A.author_top_tags(works, whole(new_tags, held_tags)))
    return publish(
        spark, folder,
        {"works": works, "authors": authors,
         "card_quarantine": typed_cards.where(F.col("error").isNotNull()),
         "work_page_quarantine": pages.where(F.col("error").isNotNull())},
        {"work_tags": new_tags, "work_texts": texts})["authors"]
