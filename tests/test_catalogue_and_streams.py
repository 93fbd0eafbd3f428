"""Published tables, the catalogue refresh, saved page files and streams kept current."""

import os

import pytest
from pyspark.sql import functions as F

from quillstat.operators.authors import author_cadence, post_buckets
from quillstat.plans import crawl
from quillstat.plans.common import produced_table, save_table
from quillstat.sources import published
from quillstat.sources.published import publish, read_published
from quillstat.sources.tables import read_table, typed_works
from quillstat.streaming import jobs


def rows(df):
    return sorted(map(repr, df.collect()))


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    folder = str(tmp_path / "store")
    assert read_published(spark, folder, "a") is None
    publish(spark, folder, {"a": spark.range(3), "b": spark.range(2)})
    before = read_published(spark, folder, "a")
    broken = spark.range(4).select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        publish(spark, folder, {"a": spark.range(9), "b": broken})
    assert read_published(spark, folder, "a").count() == 3
    publish(spark, folder, {"a": spark.range(5)}, {"b": spark.range(2, 4), "c": spark.range(0)})
    assert [read_published(spark, folder, t).count() for t in "abc"] == [5, 4, 0]
    assert before.count() == 3
    publish(spark, folder, {}, {"b": spark.range(0)})
    assert len(published.published(spark, folder)["b"]) == 2  # nothing new, no new part


def test_two_writers_are_told_apart(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "store")
    publish(spark, folder, {"a": spark.range(1)})
    latest = published._latest
    monkeypatch.setattr(published, "_latest", lambda *a: (0, latest(*a)[1]))  # read before the other's manifest
    with pytest.raises(RuntimeError, match="same time"):
        publish(spark, folder, {"a": spark.range(2)})


def test_a_produced_table_has_one_version(spark):
    save_table(spark, spark.range(3), "produced")
    save_table(spark, spark.range(5), "produced")
    assert produced_table(spark, "produced").count() == 5


def test_refresh_equals_its_parts_and_survives_a_lost_job(spark, small_dir, tmp_path, monkeypatch):
    folder = str(tmp_path / "catalogue")
    first = rows(crawl.refresh_authors(spark, small_dir, folder))
    tables = {t: rows(read_published(spark, folder, t)) for t in (
        "works", "work_tags", "work_texts", "card_quarantine", "work_page_quarantine")}
    works = {r.work_id: r for r in crawl.upsert_works(spark, small_dir).collect()}
    assert {r.work_id: r.num_hits for r in read_published(spark, folder, "works").collect()} == {
        k: r.num_hits for k, r in works.items()}
    new_texts = {r.work_id for r in crawl.assemble_work_texts(spark, small_dir).collect()}
    with_text = new_texts | {r.work_id for r in read_table(spark, small_dir, "work_texts").collect()}
    assert {r.work_id for r in read_published(spark, folder, "work_texts").collect()} == with_text
    of_author = {}
    for r in works.values():
        of_author.setdefault(r.author, []).append(r)
    want = {a: (sum(r.date_updated is not None for r in own), sum(r.num_hits for r in own) / len(own),
                max(r.word_count for r in own if r.work_id in with_text))
            for a, own in of_author.items() if any(r.date_updated for r in own)
            and any(r.work_id in with_text for r in own) and sum(r.num_hits for r in own)}
    got = read_published(spark, folder, "authors").collect()
    assert {r.author: (r.total_posts, r.avg_rating, r.max_word_count) for r in got} == want

    def die(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(crawl, "merge_works", die)
        with pytest.raises(RuntimeError):
            crawl.refresh_authors(spark, small_dir, folder)
    assert rows(crawl.refresh_authors(spark, small_dir, folder)) == first
    assert tables == {t: rows(read_published(spark, folder, t)) for t in tables}


def test_an_earlier_batch_stays_in_the_catalogue(spark, small_dir, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    cards = read_table(spark, small_dir, "listing_pages")
    middle = cards.agg(F.median("page_id")).first()[0]
    for folder, part in ((one, cards.where(F.col("page_id") <= middle)), (two, cards.where(F.col("page_id") > middle))):
        part.write.parquet(f"{folder}/listing_pages.parquet")
        for t in ("works", "work_tags", "work_texts", "work_pages"):
            os.symlink(f"{small_dir}/{t}.parquet", f"{folder}/{t}.parquet")
    results = []
    for order in ((one, two), (two, one)):
        catalogue = str(tmp_path / f"catalogue-{len(results)}")
        for folder in order:
            crawl.refresh_authors(spark, folder, catalogue)
        results.append(rows(read_published(spark, catalogue, "works")))
    crawl.refresh_authors(spark, small_dir, str(tmp_path / "whole"))
    assert results[0] == results[1] == rows(read_published(spark, str(tmp_path / "whole"), "works"))


def test_streamed_cadence_equals_batch(spark, small_dir, tmp_path):
    landing, target, checkpoint = (str(tmp_path / p) for p in ("in", "out", "checkpoint"))
    works = read_table(spark, small_dir, "works")
    part = F.pmod(F.xxhash64("title", "num_hits"), F.lit(3))
    for arrivals in ((2, 0), (1,)):  # the stream stops and starts again in between
        for k in arrivals:
            works.where(part == k).repartition(2).write.mode("append").parquet(landing)
        got = jobs.run_author_cadence(spark, landing, target, checkpoint, works.schema, files_per_batch=1)
    want = author_cadence(post_buckets(typed_works(works)))
    assert {r.author: pytest.approx(tuple(r)[1:]) for r in got.collect()} == {r.author: tuple(r)[1:] for r in want.collect()}


def test_cadence_of_distinct_buckets(spark):
    buckets = [(2021, 1, 1), (2021, 1, 2), (2021, 3, 10), (2020, 5, 18), (2020, 12, 53), (2020, 5, 19), (2021, 1, 5), (2021, 2, 5)]
    rows = spark.createDataFrame([(buckets,)], "buckets array<struct<year: int, month: int, week: int>>")
    got = rows.select(*jobs.cadence_columns(F.col("buckets"))).first()
    assert tuple(got) == pytest.approx((8 / 2, (3 / 2 + 5 / 3) / 2, (3 / 3 + 5 / 4) / 2))
