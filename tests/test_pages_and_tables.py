"""Page extraction, table typing, CSV exchange and compaction, on rows built here."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quillstat.operators.works import latest_works
from quillstat.plans.crawl import merge_works, with_raw_texts
from quillstat.plans import tables
from quillstat.sources import tables as TB

# Made-up listing cards for the test: a full card, one with no author link and
# two authors elsewhere, one with no hits and no date, and an unclosed <p>.
CARD_FULL = """
<li role="article" class="work blurb">
  <h4 class="heading"><a href="/works/7">Salt &amp; Stone</a> by <a rel="author">wren</a>
     and <a rel="author">finch</a></h4>
  <span class="rating-general rating">General</span>
  <span class="category-gen category">Gen</span>
  <span class="warning-no warnings">None</span>
  <span class="complete-no iswip">In Progress</span>
  <p class="datetime">03 Apr 2023</p>
  <ul class="tags commas">
    <li class="warnings">None</li><li class="characters">Ferry Pilot</li>
    <li class="freeforms last">Sea Voyage</li>
  </ul>
  <blockquote class="userstuff summary"><p>A crossing.<br>Then home.</blockquote>
  <dl><dd class="language">English</dd><dd class="words">1,234</dd>
      <dd class="chapters"><a>3</a>/?</dd><dd class="hits">56</dd></dl>
</li>"""
CARD_NO_AUTHOR_NO_DATE = """
<li role="article">
  <h4 class="heading"><a href="/works/8">Untitled</a></h4>
  <span class="rating-x rating">Teen</span><span class="category-x category">F/M</span>
  <span class="warning-x warnings">W</span><span class="complete-x iswip">Complete Work</span>
  <p>unclosed paragraph
  <dl><dd class="language">English</dd><dd class="words"></dd>
      <dd class="chapters">1/1</dd><dd class="kudos">4</dd></dl>
</li>"""
PAGE = f"<html><body><ol>{CARD_FULL}{CARD_NO_AUTHOR_NO_DATE}</ol></body></html>"


def long_pages(n: int, key: str) -> pa.RecordBatch:
    """Pages made up for the test, each of 400,000 characters and more."""
    page = PAGE.replace("</ol>", "</ol><dd class='published'>2024-05-06</dd><div id='chapters'>Once.</div>")
    return pa.RecordBatch.from_pydict({
        key: list(range(n)), "url": ["https://x.example/"] * n,
        "fetched_at": [datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC)] * n,
        "html": [page + "x" * 400_000] * n})


def test_versions_with_equal_figures_fall_to_their_texts(spark):
    # Invented rows: (work_id, title, date, rating, hits), all other columns equal.
    rows = [(1, "A", "5 Jan 2020", "G", "1000"), (1, "A", "05 Jan 2020", "T", "1,000"),  # the date's text decides
            (2, "A", "05 Jan 2020", "T", "7"), (2, None, "05 Jan 2020", "Z", "7"), (2, "B", "05 Jan 2020", "G", "7"),
            (3, "A", None, "G", ""), (3, "A", "some day", None, None), (3, "A", "some day", None, None),
            (None, "A", "05 Jan 2020", None, "7"), (None, "A", "05 Jan 2020", "G", "7")]
    works = spark.createDataFrame(rows, "work_id long, title string, date_updated string, rating string, num_hits string")
    works = works.select(*[F.col(c) if c in works.columns else F.lit("1").alias(c) for c in TB.WORK_TEXT_COLUMNS])
    want = {(1, "A", "G"), (2, "B", "G"), (3, "A", None), (None, "A", "G")}
    stored = with_raw_texts(None, works)
    no_cards = with_raw_texts(None, works.limit(0)).selectExpr(
        "*", "timestamp'2026-01-01' fetched_at", "1L page_id", "1 position")
    for merged in (latest_works(works), merge_works(stored, no_cards)):
        found = [(r.work_id, r.title, r.rating) for r in merged.collect()]
        assert len(found) == 4 and set(found) == want
    assert stored.columns == [*TB.WORK_TEXT_COLUMNS, "_raw_date_updated"]  # no text travels twice


def test_merge_of_few_columns_picks_the_same_versions(spark):
    # Invented rows: (work_id, title, author, rating, warning), all other columns equal.
    rows = [(1, "A", "ann", "G", "x"), (1, "A", "bob", "E", "x"), (1, "B", "abe", None, "x"), (2, None, "ann", "G", "x"),
            (2, None, "bob", None, "x"), (2, None, "bob", "T", "y"), (2, None, "bob", "T", "z"), (None, "A", "eve", "G", "x")]
    works = spark.createDataFrame(rows, "work_id long, title string, author string, rating string, warning string")
    stored = with_raw_texts(None, works.select(
        *[F.col(c) if c in works.columns else F.lit("1").alias(c) for c in TB.WORK_TEXT_COLUMNS]))
    cards = stored.where("work_id = 2 and rating = 'G'").selectExpr("*", "timestamp'2026-01-01' fetched_at", "1L page_id", "1 position")
    for new_rows in (cards, cards.limit(0)):
        whole = merge_works(stored, new_rows)
        for columns in (["work_id", "author"], ["work_id", "num_hits"], ["warning", "work_id"]):
            few = merge_works(stored, new_rows, columns=columns).select(columns)
            assert few.exceptAll(whole.select(columns)).count() == 0 and few.count() == 3


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up texts for the test: commas, quotes, backslashes, tabs, newlines,
    # outer and double spaces, non-ASCII, empty strings and nulls.
    rows = [(1, "a, b", " two  spaces ", "2020-01-01", 'He said "hi",\nthen\\left\t.'),
            (2, "", "", None, "ünïcödé ✨\r\nline"),
            (2, "", "", None, "ünïcödé ✨\r\nline"),
            (3, None, None, "x", "")]
    df = spark.createDataFrame(rows, "work_id bigint, tags string, summary string, "
                                     "publish_date string, body string")
    path = os.path.join(tempfile.mkdtemp(prefix="quillstat-csv-"), "texts")
    TB.write_table(df, path, mode="overwrite", fmt="csv")
    back = TB.read_back(spark, path, fmt="csv", schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_compact_keeps_every_row(spark, small_dir):
    src = os.path.join(tempfile.mkdtemp(prefix="quillstat-parts-"), "works")
    works = TB.read_table(spark, small_dir, "works")
    works.repartition(5).write.parquet(src)
    dst = os.path.join(tempfile.mkdtemp(prefix="quillstat-compact-"), "works")
    out = TB.compact(spark, src, dst, files=2)
    assert len([f for f in os.listdir(dst) if f.endswith(".parquet")]) <= 2
    diff = works.exceptAll(out).count() + out.exceptAll(works).count()
    assert diff == 0


def test_a_file_is_no_larger_than_one_task_can_write(spark, tmp_path):
    rows = pa.table({"noise": [os.urandom(1 << 20) for _ in range(130)]})  # cannot be compressed
    pq.write_table(rows, tmp_path / "noise.parquet")
    assert TB.files_for(spark, str(tmp_path / "noise.parquet")) == 3


def test_large_tables_are_compacted_to_several_files(spark, small_dir, monkeypatch):
    assert len(tables.compact_tables(spark, small_dir).inputFiles()) == 1
    size = os.path.getsize(os.path.join(small_dir, "works.parquet"))
    monkeypatch.setattr(TB, "FILE_BYTES", size // 3 + 1)
    assert len(tables.compact_tables(spark, small_dir).inputFiles()) == 3


def test_load_works_flags_problems(spark):
    rows = [("t", "a", 1, "31 Feb 2023", "G", "p", "w", "c", "l", "1,0", "1", "", None, "x", "5"),
            ("t", "a", 2, None, "G", "p", "w", "c", "l", "10", "2", "1", "2", "3", "4")]
    cols = ", ".join(f"{c} string" if c != "work_id" else "work_id bigint"
                     for c in TB.WORK_TEXT_COLUMNS)
    df = spark.createDataFrame(rows, cols)
    got = {r.work_id: r for r in TB.load_works(df).collect()}
    assert got[1].problem == "date_updated" and got[1].num_comments == 0
    assert got[1].num_bookmarks is None
    assert got[2].problem is None and got[2].num_chapters == 2 and got[2].date_updated is None


def test_csv_round_trip_job_is_lossless_on_stored_texts(spark, small_dir, odd_dir):
    from quillstat.plans.tables import csv_round_trip_texts
    for tables_dir in (small_dir, odd_dir):
        texts = TB.read_table(spark, tables_dir, "work_texts")
        back = csv_round_trip_texts(spark, tables_dir)
        assert back.schema == texts.schema
        assert back.exceptAll(texts).count() == 0 and texts.exceptAll(back).count() == 0
